"""Column expressions: record fields, typed decoders, mention arrays and text fingerprints."""

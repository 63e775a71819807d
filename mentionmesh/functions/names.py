"""Normalize spelling variants of a name to a canonical form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, trim
from pyspark.sql.types import StringType


def normalize_name(name: Column | str) -> Column:
    """Apply NFKC normalization, convert to lowercase, then collapse and trim ASCII whitespace."""

    def normalize_batch(names: pa.Array) -> pa.Array:
        # Spark lacks Unicode normalization, and Arrow lowercases per character, which mishandles a final sigma.
        is_non_ascii = pc.invert(pc.string_is_ascii(names)).fill_null(False)
        normalized = [
            unicodedata.normalize("NFKC", text).lower()
            for text in names.filter(is_non_ascii).to_pylist()
        ]
        return pc.replace_with_mask(
            pc.ascii_lower(names), is_non_ascii, pa.array(normalized, names.type)
        )

    return trim(
        regexp_replace(arrow_udf(normalize_batch, StringType())(name), r"\s+", " ")
    )

"""Prepare web pages and documents as training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as empty, and an empty table produces an empty result.
- Every input row produces its own result, even if its id is null or duplicated.
- Annotation operators preserve all input columns, but overwrite any that share a name with an output column.
"""

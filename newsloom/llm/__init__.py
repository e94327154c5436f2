"""Operators that prepare a text corpus for training a language model.

They share these conventions:

- Null text is treated as an empty string, and texts are never truncated.
- Annotation operators return one row per input row, including duplicates. They preserve the input
  columns, except that output columns overwrite any with the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate results are materialized under ``spark.checkpoint.dir`` to survive executor loss.
"""

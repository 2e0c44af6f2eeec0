"""Operators that prepare a text corpus for training a language model.

All operators follow these conventions:

- Each returns one row per input row, including duplicates, with its result columns added. Input
  columns with the same name as a result column are overwritten; all others are preserved.
- Null text is treated as an empty string, and an empty input produces an empty result.
- Texts are processed in full. Intermediate tables are written to the shared
  ``spark.checkpoint.dir``.

Nothing else in the library depends on this package.
"""

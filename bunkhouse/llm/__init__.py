"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, document operators return one row per input row, including duplicates,
with the result columns appended to the input columns. An input column with the same name as a result
column is overwritten; no other column names are reserved. Empty input produces an empty result.
"""

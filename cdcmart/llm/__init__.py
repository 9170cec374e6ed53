"""Text corpus preparation for language model training: scoring, deduplication, mixing, packing.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
preserves all input rows and columns and appends its output columns. An input column with the same
name as an output column is overwritten; no other names are reserved. Empty input produces empty
output, and invalid UTF-8 bytes are decoded as U+FFFD.
"""

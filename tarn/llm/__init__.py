"""Prepare text for training language models: extract, filter, deduplicate, tokenize and pack.

Unless an operator documents otherwise, null text is treated as empty, invalid UTF-8 is replaced
with U+FFFD, each input row (including duplicates) produces one output row, empty input produces
an empty result, and an output column overwrites any input column with the same name.
"""

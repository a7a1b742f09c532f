"""Prepare text corpora for training language models: extract, filter, deduplicate, mix and tokenize.

Unless documented otherwise, all operators in this package handle edge cases the same way:

- Null text is treated as an empty string. Text is processed in full, regardless of length.
- A document is identified by its id and text. Rows with the same id and text get the same result, rows that share
  only the id are different documents, and null ids sort last.
- Other columns pass through unchanged, except that a column with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.
"""

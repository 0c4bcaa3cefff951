"""Prepare a text corpus for language model training: extraction, filtering, deduplication and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

- Null text is treated as an empty string, and text is processed in full, without truncation.
- The output is the input with columns added. Other columns pass through unchanged, regardless of name, except that
  one with the same name as an added column is replaced, as with ``withColumn``.
- Rows that share a ``doc_id`` are treated as duplicates of one document. All are retained and get the same result.
- Empty input produces an empty DataFrame with the usual output schema.
- Results are independent of row order and partitioning.

Nothing else in the library imports this package.
"""

"""Operators that turn a corpus of documents into training data for language models.

All operators take a DataFrame with ``doc_id`` (long) and ``text`` columns and follow these conventions:

- Null text is treated as an empty string, and text is always processed in full.
- IDs may be null or duplicated. Rows with the same ID and text count as the same document and get the same results.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

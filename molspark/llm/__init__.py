"""Operators that turn a text corpus into training data for language models.

Inputs are DataFrames of documents with an integer ``doc_id`` column and a ``text`` column. These
rules apply to all operators; see each operator's docstring for additional ones.

- Null text is treated as an empty string. Text is never truncated.
- Rows with the same ``doc_id`` and ``text`` are duplicates of a single document.
- Where order matters, documents are sorted by ``doc_id`` ascending, nulls last. Ties between
  different texts with the same id are broken by a hash of the text.
- Other columns pass through unchanged, regardless of name. An output column replaces an input
  column of the same name.
- An empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

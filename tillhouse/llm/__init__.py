"""Operators that turn a corpus of documents into training data for language models.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text``. Unless its docstring
says otherwise, it handles edge cases as follows:

- Null text is treated as empty, and long text is never truncated.
- Documents are ranked by ``doc_id``, nulls last, with ties broken by a hash of the text. When only
  one of several documents is kept, it is the first by rank.
- Rows with the same ``doc_id`` and ``text`` are duplicates of one document. All are returned, with
  the same result.
- Other columns are never read. When they are passed through, an output column overwrites any input
  column of the same name.
- Empty input produces an empty result with the usual schema.
"""

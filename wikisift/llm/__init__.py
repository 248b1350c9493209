"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a bigint ``doc_id`` and a ``text`` column. Unless documented
otherwise:

- Each row is a separate document and produces one output row, even with null IDs or duplicate
  rows. Empty input produces an empty result with the usual schema.
- Results are added as columns, replacing any with the same name. Other columns pass through.
- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are never truncated. A task holds a few megabytes of text in memory at a time, or a single
  document if that is larger.
"""

"""Operators that turn web pages and documents into training data for language models.

All operators follow the same input conventions:

* They read ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``. Null text is treated as
  empty, and text of any length is processed without truncation. The trie reads conversations and
  whitening reads vectors; see their modules for details.
* A *report* returns the columns listed in its docstring and ignores any extra input columns. A
  *filter* preserves the input columns. Neither restricts the names of the extra columns.
* IDs may be null or duplicated, and empty input produces empty output.

Nothing else in the library imports this package.
"""

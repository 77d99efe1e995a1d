"""Text corpus preprocessing for language model training: filtering, deduplication, scoring, mixing and packing.

A documents table has the columns ``doc_id`` (bigint) and ``text``. A *word* is a run of characters other
than ASCII whitespace (space, and tab through carriage return). Operators that return documents preserve
any additional columns, regardless of name; operators that return analysis results ignore them.

The rest of the library does not depend on this package.
"""

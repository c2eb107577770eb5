"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* A null ID is valid and sorts before all other IDs.
* Columns that an operator does not reference are never read, so they may have any name. Operators
  that filter or rewrite documents pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Some also require ``lang`` and
``source``. Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null ``doc_id``, ``lang`` or ``source`` is treated as a regular value.
- Reports contain one row per input row, so duplicates are preserved.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored regardless of name. Filters pass them through unchanged; reports omit them.

Nothing else in the library depends on this package.
"""

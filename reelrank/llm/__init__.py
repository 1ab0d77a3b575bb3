"""Text preprocessing operators for language model training.

Operators take and return DataFrames. A *document* has ``doc_id`` and ``text``; a few operators also
read ``lang`` or ``source``. Unless documented otherwise, null text is treated as empty, text is
never truncated, empty input produces empty output, and extra columns have no effect regardless of
their names. Nothing else in the library depends on this package.
"""

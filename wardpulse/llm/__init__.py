"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, null text is
treated as empty, other columns are ignored regardless of name, and empty input gives empty output.
Nothing else in the library depends on this package.
"""

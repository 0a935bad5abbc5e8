"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

The operators take and return DataFrames. A document is a row with an integer ``doc_id`` and a
``text``. Nothing else in the library depends on this package.
"""

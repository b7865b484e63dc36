"""Text corpus preparation for language models: filtering, deduplication, search, tokenization and export.

Nothing else in Hazeline depends on this package.
"""

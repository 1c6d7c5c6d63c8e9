"""Text corpus preparation for LLM training: filtering, scanning, deduplication, mixing and token files.

The operators take and return DataFrames, and `queries` applies each to the stored tables. A corpus has the
columns `doc_id` (an integer) and `text`. Nothing else in the library depends on this package.
"""

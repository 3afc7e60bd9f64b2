"""Text preprocessing for LLM training: filtering, deduplication, data mixing and token files.

Each operator takes DataFrames and has its own module; ``jobs`` applies them to the tables in a
directory. Nothing else in the library depends on this package.
"""

"""Reports built on the star schema.

Each report takes a mapping of table names to DataFrames. This can be a persisted warehouse, an
export, a subset of either, or a star schema built lazily from the feeds.
"""

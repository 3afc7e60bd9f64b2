"""Structured Streaming jobs that update tables incrementally.

Rows can arrive months late and must still be counted, so watermarks cannot be used to evict state.
The jobs instead persist history in tables partitioned by event time, and each batch reads and
writes only the affected partitions. Spark's state store is used where state is already bounded.
"""

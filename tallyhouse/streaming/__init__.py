"""Structured Streaming jobs that incrementally update stored tables.

Bills can arrive months late and must still be counted, so no job drops late rows with a watermark.
Spark's state store holds only state that scales with companies and months. Per-line and per-bill
state is stored in Parquet, and each batch reads only the key range it can match.
"""

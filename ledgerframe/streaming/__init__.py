"""Structured Streaming jobs that incrementally update stored tables as messages arrive.

Late messages must never be dropped, so Spark's state store cannot be bounded by a watermark.
State is stored in Parquet tables instead and committed atomically with the results.
"""

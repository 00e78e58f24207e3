"""Structured Streaming jobs that incrementally update tables as files and events arrive.

Events can arrive arbitrarily late and must still be processed, so no watermark could safely evict
state from Spark's state store. The jobs store their state in Parquet tables instead and read back
only the part that each micro-batch affects.
"""

"""Readers, writers and generators for text formats, Parquet tables and the chain benchmark."""

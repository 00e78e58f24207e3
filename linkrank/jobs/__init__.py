"""Batch jobs that read input paths and write output paths. Existing output is never overwritten."""

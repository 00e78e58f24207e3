"""Reusable query plan patterns: checkpoints, co-partitioned loops, skew-aware joins and sorts."""

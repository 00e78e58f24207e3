"""Spark ML models for the follower graph. Each model is saved, then reloaded for scoring."""

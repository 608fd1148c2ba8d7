"""Spark MLlib and count-based models trained on the feed. Features are aggregates; full tracks are never collected."""

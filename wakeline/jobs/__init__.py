"""Batch jobs that write staged data, the collision report and incrementally updated tables."""

"""Structured Streaming jobs for the live feed and landing directories.

Each job returns unstarted writers, so the caller chooses the trigger. Checkpoints are stored in the job's output
directory, and restarting with the same directory neither loses nor duplicates data.
"""

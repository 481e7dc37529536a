"""Structured Streaming jobs for incoming exports and the change feed.

Each job stores its checkpoint in its output folder, so restarting with the same folder resumes the
job. No job uses a watermark, so late messages are never dropped.
"""

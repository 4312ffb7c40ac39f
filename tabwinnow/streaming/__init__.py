"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job returns its running query. When restarted with the same output folder, it resumes from its checkpoint
without losing or duplicating rows. No job uses a watermark, so late data is never dropped.
"""

"""Structured Streaming jobs that incrementally update tables as files land.

Each job stores its checkpoint in its output folder and resumes from it without losing or duplicating rows. By default
a job processes all available data and stops, which suits scheduled runs; with ``every="1 minute"`` it keeps running.
The jobs use no watermark, because comments can arrive months after publication and late data must not be dropped.
"""

"""Structured Streaming jobs that read from file sources.

The streams use no watermarks, because corrections must be applied even if they arrive a year late.
Each stream stores its checkpoint under its output directory and resumes from it on restart.
"""

"""Structured Streaming jobs over arriving production lines.

Arriving lines are read with a file-stream source; progress lives in each
query's checkpoint folder, so a stopped or crashed job resumes where it left
off, neither losing nor repeating lines.
"""

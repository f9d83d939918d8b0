"""Structured Streaming jobs: the fact table, the headline figures, landed
line cleaning and trip quality counts, maintained as data arrives."""

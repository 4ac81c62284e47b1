"""Structured Streaming jobs. Each runs until stopped or drained and resumes from its checkpoint."""

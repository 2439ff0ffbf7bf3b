"""Structured Streaming jobs. Each processes the data that has arrived since its last run, then stops."""

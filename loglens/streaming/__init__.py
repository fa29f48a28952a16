"""Structured Streaming jobs over log lines landing as files."""

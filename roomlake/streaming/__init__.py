"""Structured Streaming jobs that process response, snapshot and search files as they arrive."""

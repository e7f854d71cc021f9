"""Structured Streaming jobs whose micro-batch output is idempotent by batch id."""

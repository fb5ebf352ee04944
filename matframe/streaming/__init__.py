"""Structured Streaming jobs that keep matframe tables current."""

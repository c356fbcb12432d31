"""Structured Streaming jobs over the ratings log and the raw rating lines."""

"""Structured Streaming jobs: the bronze/silver/gold message pipeline."""

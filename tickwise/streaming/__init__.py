"""Structured Streaming jobs of the tick pipeline."""

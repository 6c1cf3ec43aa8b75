"""Structured Streaming jobs over the cell stream and the observation stream."""

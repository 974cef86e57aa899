"""Structured Streaming queries over incoming readings."""

"""Structured Streaming jobs over the account change feed."""

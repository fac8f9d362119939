"""Structured Streaming jobs over the session table and the intraday exports."""

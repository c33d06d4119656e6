"""Structured Streaming jobs over the play deliveries and feed pages."""

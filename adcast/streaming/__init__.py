"""Structured Streaming: scoring ad files as they arrive with a saved deal model (``scoring``)."""

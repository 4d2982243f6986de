"""Structured Streaming services over an inbox of uploaded reviews."""

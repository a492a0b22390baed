"""Streaming forms of the reports and the message pipeline."""

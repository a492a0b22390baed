"""Readers for the raw extracts and writers for reports, predictions and models."""

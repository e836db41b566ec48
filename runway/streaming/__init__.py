"""Structured Streaming versions of the fact load and its running reports."""

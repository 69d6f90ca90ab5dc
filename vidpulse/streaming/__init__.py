"""Structured Streaming versions of the staging builds."""

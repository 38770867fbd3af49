"""Streaming and incremental jobs that keep panel, model and quality tables current."""

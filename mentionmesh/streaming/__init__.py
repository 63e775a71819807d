"""Restartable Structured Streaming consumers that keep the graph and its views up to date."""

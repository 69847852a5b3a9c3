"""Structured Streaming: file sources, daily monitoring, table upserts and online learning."""

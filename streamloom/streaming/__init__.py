"""Structured Streaming: sources, exactly-once sinks and the pipelines."""

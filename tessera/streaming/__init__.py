"""Structured Streaming: sources, versioned sinks, query runner and the
word-count transformations shared with batch jobs."""

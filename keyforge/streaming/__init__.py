"""Structured Streaming building blocks: the micro-batch runner and stateful jobs."""

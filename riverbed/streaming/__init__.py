"""Structured Streaming jobs: landed files read as file streams and merged per
micro-batch with the same operators as the batch jobs."""

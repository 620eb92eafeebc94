"""Structured Streaming over the rating log: parsing, deduplication, exactly-once sinks, jobs."""

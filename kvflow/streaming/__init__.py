"""Structured Streaming jobs: topic copies, value maps and the sampler."""

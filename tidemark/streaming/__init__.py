"""Structured Streaming forms of the jobs: sources, runners and stateful pipelines."""

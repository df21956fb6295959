"""Structured Streaming jobs: files landing in a folder are staged, counted,
diagnosed and merged into the master exactly once each."""

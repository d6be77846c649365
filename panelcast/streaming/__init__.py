"""Structured Streaming jobs: request scoring and the continuously maintained clean feed."""

"""Readers and writers for raw inputs, the clean feed, requests and warehouse tables."""

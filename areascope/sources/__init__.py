"""Readers that parse stored tables, CSV text, web pages and search responses into typed rows."""

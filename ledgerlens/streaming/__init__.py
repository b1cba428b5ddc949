"""Structured Streaming jobs that keep the expense table and reports current."""

"""Structured Streaming jobs over the message feed and over folders of CSV files."""

"""Readers and writers: stored tables, API payloads, CSV files and the fetcher."""

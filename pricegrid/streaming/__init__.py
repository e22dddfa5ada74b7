"""Structured Streaming versions of the recurring insert-only and upsert loads."""

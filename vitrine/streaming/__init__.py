"""Structured Streaming jobs that land incoming files and upsert their rows into a store."""

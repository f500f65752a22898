"""Durable state with exactly-once batch updates."""

"""Structured Streaming support: idempotent micro-batch stores, window closing and keyed state."""

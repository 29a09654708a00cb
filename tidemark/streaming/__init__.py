"""Structured Streaming jobs that keep staged fills, trader aggregates, minute bars
and top of book current from file streams."""

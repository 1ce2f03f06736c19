"""Structured Streaming aggregations that remain correct with late data and across restarts."""

"""Sinks for data and sync state: the lake, the warehouse and watermarks."""

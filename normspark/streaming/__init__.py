"""Structured Streaming jobs over posting files as they are delivered."""

"""Structured Streaming jobs that keep scores, decisions and fitted statistics up to date."""

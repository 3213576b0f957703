"""Structured Streaming jobs that follow the archive as yearly files arrive."""

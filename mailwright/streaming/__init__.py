"""Structured Streaming jobs that incrementally update report tables as source files arrive."""

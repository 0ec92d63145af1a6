"""Structured Streaming jobs. Each keeps a table up to date and can recover from an interruption at any point."""

"""Structured Streaming jobs that keep reports current as drop files land."""

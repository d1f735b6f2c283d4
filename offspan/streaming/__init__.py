"""Structured Streaming services. Each keeps all its state in one folder and resumes from it."""

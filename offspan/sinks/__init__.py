"""Sinks for results and models, and their corresponding readers."""

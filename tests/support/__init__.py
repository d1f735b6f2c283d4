"""Brute-force reference implementations, test tables and comparison helpers. Nothing here imports the library."""

"""Readers for input vectors and saved models."""

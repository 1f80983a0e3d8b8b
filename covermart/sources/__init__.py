"""Readers for source tables and writers for intermediate and published tables."""

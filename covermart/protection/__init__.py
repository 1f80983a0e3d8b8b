"""Reversible tokenization that protects contract numbers while keeping them usable as join keys."""

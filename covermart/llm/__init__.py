"""Operators that turn raw pages, documents and embeddings into training data for language models."""

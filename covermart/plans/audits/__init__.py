"""Data quality checks for sources, join keys and stored features."""

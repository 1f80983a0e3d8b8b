"""Builds the fact table from contracts, cards and the insurer's feeds."""

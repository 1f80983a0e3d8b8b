"""Staging and reconciliation of contracts from the versioned warehouse tables."""

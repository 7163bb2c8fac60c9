"""Transfers between accounts: leg matching and graph analysis."""

"""Profiling, data quality and reconciliation checks for deliveries, loads and topics."""

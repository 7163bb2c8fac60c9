"""Warehouse reports. Amounts are summed in exact cents, and day and month boundaries use UTC."""

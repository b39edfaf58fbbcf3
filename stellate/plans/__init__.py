"""Warehouse storage and the load plans that write it."""

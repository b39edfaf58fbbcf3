"""Structured Streaming loads: orders, type 1 and type 2 customers, running revenue."""

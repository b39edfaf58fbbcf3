"""Readers for the warehouse's inputs: feed tables, landed files, REST, JDBC."""

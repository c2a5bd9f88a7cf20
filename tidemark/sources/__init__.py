"""Readers for landed tables, topic copies, value-only message streams and the schema registry."""

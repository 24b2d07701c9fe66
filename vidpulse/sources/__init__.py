"""Readers for landed tables and streams."""

"""Readers and writers for the landed tables and the typed tables derived from them."""

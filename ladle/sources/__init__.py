"""Readers for the raw landing tables and the warehouse table store."""

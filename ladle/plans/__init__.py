"""Warehouse, mart, report, quality and replay jobs built from the operators."""

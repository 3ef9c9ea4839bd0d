"""Reusable DataFrame operators: history, point-in-time joins, keys, upserts and checks."""

"""Reusable DataFrame operators: deduplication, keys, joins and audits."""

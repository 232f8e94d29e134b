"""Reusable DataFrame operators: relational helpers, joins, event-time windows and ordered scans."""

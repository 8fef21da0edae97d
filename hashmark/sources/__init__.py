"""Readers and writers for raw tables, CSV deliveries, catalog tables and incrementally updated tables."""

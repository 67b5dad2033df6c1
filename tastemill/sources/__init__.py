"""Readers and writers for tables, CSV deliveries, text dumps, splits and models."""

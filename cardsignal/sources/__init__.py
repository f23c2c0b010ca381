"""Readers and writers for tables, CSV exports, run directories and persisted stages."""

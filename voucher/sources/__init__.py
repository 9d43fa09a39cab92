"""Readers and writers for export tables, CSV exports and catalogue versions."""

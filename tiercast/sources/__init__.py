"""Readers and writers for input tables, raw CSV files, reports and persisted state."""

"""Readers and writers for vendor CSV files, loaded feed tables and the warehouse."""

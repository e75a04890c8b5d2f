"""Warehouse tables defined as DataFrame transformations."""

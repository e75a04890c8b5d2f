"""Batch jobs that load, build, validate, merge and publish the warehouse tables."""

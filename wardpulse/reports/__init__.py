"""Batch reports over valid readings or their window aggregates."""

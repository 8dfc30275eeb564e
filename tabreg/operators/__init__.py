"""Reusable DataFrame steps: schema roles, splits, moments, encoders, models and metrics."""

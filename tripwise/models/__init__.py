"""Spark ML stages for duration models and their error metrics."""

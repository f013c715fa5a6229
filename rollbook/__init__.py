"""Rollbook: Spark jobs that sync a college group's records with its desktop and mobile clients."""

__version__ = "0.1.0"

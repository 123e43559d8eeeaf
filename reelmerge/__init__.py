"""Merge overlapping film feeds from multiple providers into one analytics table using Spark."""

__version__ = "0.1.0"

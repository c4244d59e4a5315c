"""Spark jobs for e-commerce catalog, moderation, search, recommendations and monitoring."""

__version__ = "0.1.0"

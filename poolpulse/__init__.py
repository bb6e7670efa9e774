"""Engagement analytics on Spark for a platform where people collect money in shared pools."""

__version__ = "0.1.0"

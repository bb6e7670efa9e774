"""Builders for scalar Spark SQL expression strings, which operators embed in larger expressions."""

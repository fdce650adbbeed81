"""Cleaning, warehousing, analytics and retrieval for film and series catalogs on Apache Spark."""

__version__ = "0.1.0"

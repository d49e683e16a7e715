"""Order analytics, schema migration and integrity checks for a delivery business, on Spark."""

__version__ = "0.1.0"

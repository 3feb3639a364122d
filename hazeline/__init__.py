"""Hazeline: an air-quality data warehouse and analytics library built on PySpark."""

__version__ = "0.1.0"

"""Spark retail analytics: build marts and models from raw sales, customers, products and prices."""

__version__ = "0.1.0"

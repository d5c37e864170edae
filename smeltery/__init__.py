"""A retail data warehouse on PySpark: landing files, bronze, silver and gold layers, and logs."""

__version__ = "0.1.0"

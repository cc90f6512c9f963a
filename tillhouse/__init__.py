"""Tillhouse: a bronze, silver and gold warehouse for marketplace data, built on PySpark."""

__version__ = "0.1.0"

"""Analytics marts for short videos published on several platforms, built with PySpark."""

__version__ = "0.1.0"

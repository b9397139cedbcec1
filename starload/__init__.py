"""Load, validate and analyse a dimensional sales warehouse with PySpark."""

__version__ = "0.1.0"

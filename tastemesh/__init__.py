"""Item-based recipe recommendation on PySpark."""

__version__ = "0.1.0"

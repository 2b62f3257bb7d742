"""Order analytics on Spark: transform raw data into cleaned tables, marts, a star schema and reports."""

__version__ = "0.1.0"

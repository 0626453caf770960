"""Quern takes large tables and text collections from raw files to evaluated models, on Apache Spark."""

__version__ = "0.1.0"

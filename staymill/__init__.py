"""Load, validate and analyse snapshots of short-stay rental listings with Apache Spark."""

__version__ = "0.1.0"

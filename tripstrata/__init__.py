"""Spark jobs for a medallion lakehouse of taxi trips and the platform that runs it."""

__version__ = "0.1.0"

"""A Spark feature store for lending that builds model-ready customer snapshots from CSV feeds."""

__version__ = "0.1.0"

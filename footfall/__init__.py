"""User-behaviour analytics on Spark: event ingest, alerts, warehouse loads and fraud scoring."""

__version__ = "0.1.0"

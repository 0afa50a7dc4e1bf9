"""Consumer-loan analytics on Spark: raw, staging and analytics layers, data quality checks and streaming."""

__version__ = "0.1.0"

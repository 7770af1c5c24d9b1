"""Daily ingestion, analytics and prediction for rental room listings on Apache Spark."""

__version__ = "0.1.0"

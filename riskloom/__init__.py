"""Card-fraud and loan-default analytics on Apache Spark."""

__version__ = "0.1.0"

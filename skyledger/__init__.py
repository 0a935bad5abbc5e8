"""Flight-record ingestion, validation, reporting and loading on Apache Spark."""

__version__ = "0.1.0"

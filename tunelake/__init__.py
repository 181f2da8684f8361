"""An Apache Spark lakehouse for the event streams of a music streaming service."""

__version__ = "0.1.0"

"""Term selection, classification and moderation of product reviews on Apache Spark."""

__version__ = "0.1.0"

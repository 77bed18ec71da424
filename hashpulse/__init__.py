"""Hashtag trends and topic sentiment over feeds of short messages, on Apache Spark."""

__version__ = "0.1.0"

"""Call and visit coverage reporting for a collections desk, on Apache Spark."""

__version__ = "0.1.0"

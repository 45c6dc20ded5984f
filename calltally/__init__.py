"""Sales analytics for a call centre, written as Spark jobs."""

__version__ = "0.1.0"

"""Analytics for wiki dumps, view counts and edit logs, written as Spark jobs."""

__version__ = "0.1.0"

"""A market-data lakehouse on PySpark: quotes, daily bars, news and company filings."""

__version__ = "0.1.0"

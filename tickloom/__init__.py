"""Live price aggregation on Spark: build tick tables, candles and drawdown from change feeds."""

__version__ = "0.1.0"

"""tapeflow: order-flow analytics on Spark.

Trade and top-of-book quote logs are captured, converted into a Parquet lake and
turned into one-minute features (OHLC bars, buy/sell volume, delta, cumulative
delta, footprint, point of control, quote pressure, trade speed), then into
reports, leaderboards and exportable datasets. Everything is expressed as
DataFrame or Structured Streaming work so it runs unchanged from a laptop to a
cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""volsmith: realized-volatility features, price recovery, bucket neighbours and
forecasting models for bucketed order-book and trade ticks, built on Spark SQL and MLlib.

Every operator takes and returns DataFrames. Tick tables are keyed by
``(stock_id, time_id)`` (a stock-bucket) and ordered inside a bucket by
``seconds_in_bucket``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

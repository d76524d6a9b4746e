"""Stream and batch analytics for an online shop and game platform, built on PySpark.

The package turns raw topic records (behaviour events, game top-ups, orders,
payments, log lines and product change events) into the reports a streaming
team runs: keyed and windowed aggregates, rankings, stream joins, enrichment,
running results with state expiry, change capture and resumable sinks.

Every operator is a function from DataFrames to a DataFrame, so the same code
serves batch tables and Structured Streaming inputs wherever Spark allows.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

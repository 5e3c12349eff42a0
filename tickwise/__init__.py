"""tickwise: market-tick analytics on Spark.

Turns raw feed frames and tick messages into typed ticks, sliding price and
volume bars, breakout and cross signals, serving queries and maintained
time-partitioned tables, on the DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"

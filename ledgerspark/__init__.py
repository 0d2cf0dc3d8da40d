"""ledgerspark: token-transfer ingestion, queries and wallet anomaly scoring on Apache Spark.

The library turns raw EVM ``Transfer`` event logs into an exact-decimal, era-partitioned
transfer table, answers whale-alert, wallet and operational-status queries over that table,
and trains and applies a robust-scaled isolation-forest wallet model, all as Spark jobs.
"""

__version__ = "0.1.0"

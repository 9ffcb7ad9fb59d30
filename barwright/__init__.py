"""barwright: daily market-bar analytics on Spark.

Builds one clean bar per ticker and UTC day from trades, vendor payloads or
landing CSV files, upserts them idempotently into a stored bar table, derives
technical features with window functions, and trains, evaluates and applies
direction classifiers with MLlib. Every operator is a DataFrame function; the
jobs in ``barwright.plans`` compose them and take table folders as arguments.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

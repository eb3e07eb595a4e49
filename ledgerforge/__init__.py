"""ledgerforge: anti-money-laundering data generation and investigation on Spark.

The package builds a reproducible banking dataset (accounts, retail and
corporate customers, transactions and suspicious-transaction case lines) and a
phone-usage log at any size, stores them as Parquet or CSV, and analyses them:
it finds every transaction of anyone involved in a reported case, enriches
those transactions, profiles cases and parties, checks data quality, and runs
the same investigations incrementally with Structured Streaming.

Every operator is a function over DataFrames built from built-in Spark
expressions, so the same seed gives the same rows on a laptop or a cluster.
"""

__version__ = "0.1.0"

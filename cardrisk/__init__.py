"""Card-payment fraud analytics on Apache Spark.

The package reads a cardholder master, a labelled transaction history and a feed of
raw transaction lines; derives per-transaction features (cardholder age, home to
merchant distance, encoded categoricals); trains and evaluates fraud classifiers with
MLlib; and scores new transactions in batch or with Structured Streaming. Every job is
expressed with DataFrame operations so that Spark plans, partitions and shuffles it.

Layout:

* ``sources``   -- declared schemas, table readers, feed-line parsing, CSV exchange,
                   versioned parquet tables and model storage.
* ``functions`` -- column expressions (timestamps, haversine distance, text cleaning).
* ``operators`` -- DataFrame -> DataFrame building blocks (joins, features, windows,
                   encoding, balancing, training, evaluation).
* ``plans``     -- runnable jobs and reports, each a function of (spark, tables_dir).
* ``streaming`` -- Structured Streaming jobs over the transaction feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

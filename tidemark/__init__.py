"""tidemark: exchange-lake analytics on Spark.

Fills, candles, position snapshots and order books stored as date-partitioned
Parquet are turned into trader, market and liquidity tables with Spark's own
DataFrame operators.  Subpackages:

- ``sources``: lake readers and table writers (full, incremental, upsert).
- ``functions``: column expressions shared by the operators.
- ``operators``: DataFrame-to-DataFrame models and reports.
- ``plans``: jobs that read a lake root, run operators and return results.
- ``streaming``: the same staging and aggregation kept current from file streams.
"""

__version__ = "0.1.0"

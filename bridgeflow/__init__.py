"""Spark-native analytics for stablecoin flows through blockchain bridges.

The package turns raw ERC-20 transfer logs into daily bridge flow tables, scores
anomalies, assembles daily briefings with their evidence, and produces the digests
and decoded registry events needed to check those briefings later.  Every operator
takes and returns DataFrames, with ``day`` and ``chain`` as ordinary columns, so a
multi-day, multi-chain backfill is a single Spark job.
"""

DEFAULT_ZONE = "Asia/Tokyo"
DEFAULT_CHAIN = "ethereum"

"""Numbered sample documents for seeding an empty index.

Document k, counted from 1, is ``{"test": "test<k>", "timestamp": ...}`` with
the timestamp ``k - 1`` seconds after a fixed start, as ISO-8601 text without a
zone.  They give an index something to hold before real traffic arrives, for
example to try the index-to-collection copy end to end.  The rows come from
``spark.range``, so any number of them is generated on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..streaming import index

SEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def seed_documents(spark: SparkSession, n: int = 10, start: str = "2026-03-01 00:00:00") -> DataFrame:
    """Documents 1..n as (test, timestamp) rows."""
    k = F.col("id")
    at = F.timestamp_seconds(F.unix_seconds(F.lit(start).cast("timestamp")) + k - F.lit(1))
    return spark.range(1, n + 1).select(F.concat(F.lit("test"), k.cast("string")).alias("test"),
                                        F.date_format(at, SEED_TIME_FORMAT).alias("timestamp"))


def seed_index(spark: SparkSession, folder: str, n: int = 10, start: str = "2026-03-01 00:00:00") -> DataFrame:
    """Append the seed documents to the index at ``folder``; ids derive from ``test``, so re-seeding replaces them."""
    docs = seed_documents(spark, n, start)
    rows = docs.select(index.id_from("test").alias("doc_id"),
                       index.source_document(test=F.col("test"), timestamp=F.col("timestamp")).alias("source"))
    index.append(rows, folder, "seed", 0)
    return index.read(spark, folder)

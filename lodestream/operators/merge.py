"""Copies of a payload beyond those a collection already stores.

Merging new documents into a collection keeps every stored document and adds
incoming copies only where the incoming side holds a payload more often than
the stored side.  Which copies are added must be repeatable, so the first
``stored`` incoming copies in position order are skipped and the rest added.

Ranking all copies of a payload in one window would put a payload sent by a
hot producer into a single task.  The rank is built in two levels instead:
copies are counted per (payload, hub, partition, chunk of sequence numbers)
with a partial aggregation, a running sum over those chunk counts gives each
chunk the number of copies before it, and only then are rows numbered within
their chunk.  A chunk spans at most ``chunk_size`` sequence numbers of one
partition, so no window holds more rows than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sequence numbers per chunk: bounds the rows any single window task numbers.
CHUNK_SIZE = 1 << 16


def surplus_copies(incoming: DataFrame, stored_counts: DataFrame, order=("hub", "partition", "sequence_number"),
                   chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Incoming rows beyond the first ``stored`` copies of their payload, in position order.

    ``incoming`` has a payload identifier ``digest`` and the position columns
    named in ``order`` (the last one numeric, unique within the others).
    ``stored_counts`` has (digest, stored); a digest missing from it has no
    stored copy, so all its incoming copies are returned.
    """
    h, p, s = order
    key = ["digest", h, p, "_chunk"]
    rows = incoming.withColumn("_chunk", F.floor(F.col(s) / F.lit(chunk_size)))
    chunks = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    chunks = chunks.join(stored_counts.select("digest", "stored"), "digest", "left")
    before = Window.partitionBy("digest").orderBy(h, p, "_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # Chunks wholly inside the first `stored` copies add nothing; of the rest,
    # `_skip` copies at the start of the chunk are still to be skipped.
    kept = chunks.filter(F.col("_before") + F.col("_n") > F.coalesce(F.col("stored"), F.lit(0))) \
        .select(*key, (F.coalesce(F.col("stored"), F.lit(0)) - F.col("_before")).alias("_skip"))
    joined = rows.join(kept, key)
    within = F.row_number().over(Window.partitionBy(*key).orderBy(s))
    return (joined.withColumn("_rank", within)
                  .filter(F.col("_rank") > F.col("_skip"))
                  .drop("_chunk", "_skip", "_rank"))

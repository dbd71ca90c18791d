"""Consumer checkpoint jobs: resume positions, lag, regressions, resuming a read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources import hub
from ..streaming import sinks
from .common import hub_messages

POS = hub.POSITION
# Resume positions hold one row per (hub, consumer group, partition): a set
# bounded by partition counts and consumer groups, never by message volume.
MAX_RESUME_ROWS = 1_000_000


def latest_checkpoint_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """The position each consumer group would resume from, per hub partition."""
    session.prepare(spark)
    return hub.latest_checkpoints(hub.checkpoints(spark, root).dropDuplicates())


def consumer_lag_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Messages each consumer group still has to read, per hub partition."""
    latest = latest_checkpoint_per_partition(spark, root).select(
        "hub", "consumer_group", "partition", F.col("sequence_number").alias("checkpoint_sequence"))
    latest = sinks.broadcast_checked(latest, MAX_RESUME_ROWS)
    pos = hub.distinct_positions(hub_messages(spark, root, None, POS))
    last = pos.groupBy("hub", "partition").agg(F.max("sequence_number").alias("last_sequence"))
    behind = (pos.join(latest, ["hub", "partition"])
                 .filter(F.col("sequence_number") > F.col("checkpoint_sequence"))
                 .groupBy("hub", "consumer_group", "partition").agg(F.count(F.lit(1)).alias("behind")))
    return (latest.join(last, ["hub", "partition"], "left")
                  .join(behind, ["hub", "consumer_group", "partition"], "left")
                  .select("hub", "consumer_group", "partition", "checkpoint_sequence", "last_sequence",
                          F.coalesce("behind", F.lit(0)).cast("bigint").alias("behind")))


def checkpoint_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoint writes that moved a consumer backwards."""
    session.prepare(spark)
    return hub.checkpoint_regressions(hub.checkpoints(spark, root))


def resume_positions(spark: SparkSession, root: str, hub_name: str, group: str) -> DataFrame:
    """(hub, partition, start_sequence) for one consumer group of one hub."""
    latest = latest_checkpoint_per_partition(spark, root)
    return latest.filter((F.col("hub") == hub_name) & (F.col("consumer_group") == group)) \
        .select("hub", "partition", F.col("sequence_number").alias("start_sequence"))


def read_after_checkpoints(spark: SparkSession, root: str, hub_name: str, group: str) -> DataFrame:
    """A hub's messages after each partition's saved position (all of it when none)."""
    msgs = hub_messages(spark, root, [hub_name], POS + ["enqueued_time", "body"])
    starts = resume_positions(spark, root, hub_name, group)
    return hub.distinct_positions(hub.after_positions(msgs, starts))


def new_checkpoints(df: DataFrame, group: str) -> DataFrame:
    """Checkpoint rows recording the last position read per partition."""
    best = F.max_by(F.struct("offset", "sequence_number"), "sequence_number")
    return (df.groupBy("hub", "partition").agg(best.alias("b"))
              .select("hub", F.lit(group).alias("consumer_group"), "partition",
                      F.col("b.offset").alias("offset"), F.col("b.sequence_number").alias("sequence_number"),
                      F.current_timestamp().alias("updated_time")))


def resume_from_consumer_checkpoints(spark: SparkSession, root: str, hub_name: str = "wad",
                                     group: str = "$Default") -> DataFrame:
    """Read a hub from its saved positions and record the new positions reached."""
    msgs = hub_messages(spark, root, [hub_name], POS + ["offset", "enqueued_time", "body"])
    starts = resume_positions(spark, root, hub_name, group)
    todo = hub.distinct_positions(hub.after_positions(msgs, starts))
    folder = session.run_folder(spark, "consumer-checkpoints")
    sinks.write_table(new_checkpoints(todo, group), folder, mode="append")
    return todo.select("partition", "sequence_number", "enqueued_time", "body")


def start_position_filter(spark: SparkSession, root: str, hub_name: str = "lad",
                          start: str = "2026-03-04 00:00:00") -> DataFrame:
    """A hub read from a given enqueue time instead of the beginning."""
    msgs = hub_messages(spark, root, [hub_name], POS + ["enqueued_time", "body"])
    if start not in (None, "-1", -1):
        msgs = hub.from_enqueued_time(msgs, start)
    return hub.distinct_positions(msgs).select("partition", "sequence_number", "enqueued_time", "body")


# Reference results as DuckDB SQL over the landed tables (views named like the tables).
LATEST_CHECKPOINT_PER_PARTITION_SQL = """
SELECT hub, consumer_group, "partition", "offset", sequence_number, updated_time FROM (
  SELECT *, row_number() OVER (
    PARTITION BY hub, consumer_group, "partition"
    ORDER BY updated_time DESC, sequence_number DESC, TRY_CAST("offset" AS HUGEINT) DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM consumer_checkpoints)) AS ranked
WHERE rn = 1
"""

CHECKPOINT_REGRESSIONS_SQL = """
SELECT hub, consumer_group, "partition", updated_time, sequence_number, previous_sequence FROM (
  SELECT *, lag(sequence_number) OVER (
    PARTITION BY hub, consumer_group, "partition" ORDER BY updated_time, sequence_number) AS previous_sequence
  FROM (SELECT DISTINCT * FROM consumer_checkpoints)) AS ordered
WHERE sequence_number < previous_sequence
"""

CONSUMER_LAG_BY_PARTITION_SQL = """
WITH latest AS (
  SELECT hub, consumer_group, "partition", sequence_number AS checkpoint_sequence FROM (
    SELECT *, row_number() OVER (
      PARTITION BY hub, consumer_group, "partition"
      ORDER BY updated_time DESC, sequence_number DESC, TRY_CAST("offset" AS HUGEINT) DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM consumer_checkpoints)) AS ranked
  WHERE rn = 1),
pos AS (SELECT DISTINCT hub, "partition", sequence_number FROM hub_messages),
tops AS (SELECT hub, "partition", max(sequence_number) AS last_sequence FROM pos GROUP BY hub, "partition")
SELECT l.hub, l.consumer_group, l."partition", l.checkpoint_sequence, t.last_sequence,
       (SELECT count(*) FROM pos p WHERE p.hub = l.hub AND p."partition" = l."partition"
          AND p.sequence_number > l.checkpoint_sequence) AS behind
FROM latest l LEFT JOIN tops t ON t.hub = l.hub AND t."partition" = l."partition"
"""

START_POSITION_FILTER_SQL = """
SELECT DISTINCT "partition", sequence_number, enqueued_time, body FROM hub_messages
WHERE hub = 'lad' AND enqueued_time >= TIMESTAMPTZ '2026-03-04 00:00:00+00'
"""

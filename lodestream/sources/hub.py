"""Event-stream envelopes: schema, batch and stream reads, start positions.

An envelope is one message as the hub delivered it.  A position is
(hub, partition, sequence_number); a consumer that re-reads a partition
delivers exact copies of a position, which every job counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField, StructType,
                               TimestampType)

from .tables import read_table, stream_table, table_path

POSITION = ["hub", "partition", "sequence_number"]

# Envelope as a reader consumes it.
ENVELOPE_SCHEMA = StructType([
    StructField("hub", StringType()),
    StructField("partition", StringType()),
    StructField("offset", StringType()),
    StructField("sequence_number", LongType()),
    StructField("enqueued_time", TimestampType()),
    StructField("body", BinaryType()),
])

# Envelope as landed, with the producer's key and content type.
MESSAGE_SCHEMA = StructType(ENVELOPE_SCHEMA.fields[:5] + [
    StructField("partition_key", StringType()),
    StructField("content_type", StringType()),
    StructField("body", BinaryType()),
])

CHECKPOINT_SCHEMA = StructType([
    StructField("hub", StringType()),
    StructField("consumer_group", StringType()),
    StructField("partition", StringType()),
    StructField("offset", StringType()),
    StructField("sequence_number", LongType()),
    StructField("updated_time", TimestampType()),
])

BEGINNING = -1
# Start positions are one row per stream partition; broadcast them up to this many.
MAX_START_ROWS = 100_000


def messages(spark: SparkSession, root: str, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Batch read of the landed messages table."""
    return read_table(spark, table_path(root, "hub_messages"), schema)


def message_stream(spark: SparkSession, root: str, schema: StructType = ENVELOPE_SCHEMA,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed messages as a stream of envelopes with the declared schema."""
    return stream_table(spark, table_path(root, "hub_messages"), schema, max_files_per_trigger)


def _groupable(dtype) -> bool:
    text = dtype.simpleString()
    return "variant" not in text and "map<" not in text


def distinct_positions(df: DataFrame, extra_keys=()) -> DataFrame:
    """Keep one row per position (and per ``extra_keys``, e.g. an element index).

    Copies of a position are whole-row copies, so whatever a job extracts
    from them is equal too.  Project the rows down to what the job needs
    before calling this: only those columns cross the shuffle, and map-side
    partial aggregation drops copies early.  When every column can be a
    grouping key this is a hash ``distinct`` over the row; a VARIANT column
    cannot, so then one row per key is kept with ``dropDuplicates``.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(POSITION + list(extra_keys))


def checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "consumer_checkpoints"), CHECKPOINT_SCHEMA)


def latest_checkpoints(cp: DataFrame) -> DataFrame:
    """The checkpoint each (hub, consumer_group, partition) would resume from.

    Latest by updated_time, then sequence_number, then offset as a number.
    One row per group: ``max_by`` over a struct ordering, so the work is a
    partial aggregation, never a window over a whole partition's history.
    """
    order = F.struct(
        F.col("updated_time"), F.col("sequence_number"),
        F.col("offset").try_cast("decimal(38,0)").alias("offset_num"), F.col("offset"),
    )
    best = F.max(F.struct(order.alias("o"), F.struct("offset", "sequence_number", "updated_time").alias("r")))
    return (cp.groupBy("hub", "consumer_group", "partition")
              .agg(best.alias("b"))
              .select("hub", "consumer_group", "partition",
                      F.col("b.r.offset").alias("offset"),
                      F.col("b.r.sequence_number").alias("sequence_number"),
                      F.col("b.r.updated_time").alias("updated_time")))


def after_positions(df: DataFrame, starts: DataFrame) -> DataFrame:
    """Keep messages whose sequence_number is after their partition's start.

    ``starts`` has (hub, partition, start_sequence); a partition missing from it
    or with start -1 is read from the beginning.  ``starts`` holds one row per
    stream partition; it is broadcast when its row count is within
    ``MAX_START_ROWS``, otherwise joined with a shuffle.
    """
    s = starts.select("hub", "partition", "start_sequence")
    if s.limit(MAX_START_ROWS + 1).count() <= MAX_START_ROWS:
        s = F.broadcast(s)
    joined = df.join(s, ["hub", "partition"], "left")
    return (joined
            .filter(F.col("start_sequence").isNull()
                    | (F.col("start_sequence") <= F.lit(BEGINNING))
                    | (F.col("sequence_number") > F.col("start_sequence")))
            .drop("start_sequence"))


def from_enqueued_time(df: DataFrame, start) -> DataFrame:
    """Keep messages enqueued at or after ``start`` (a timestamp or its text)."""
    return df.filter(F.col("enqueued_time") >= F.lit(start).cast("timestamp"))


def checkpoint_regressions(cp: DataFrame) -> DataFrame:
    """Checkpoint writes whose sequence number is below the one written just before.

    Order is (updated_time, sequence_number) within (hub, consumer_group,
    partition).  A partition's checkpoint history can be as long as its
    message log, so the previous write is found by range slices rather than
    one window per partition (see :func:`previous_in_order`).
    """
    from ..operators.ordered import previous_in_order
    keys = ["hub", "consumer_group", "partition"]
    prev = previous_in_order(cp.dropDuplicates(), keys, ["updated_time", "sequence_number"], "sequence_number",
                             "previous_sequence")
    return (prev.filter(F.col("sequence_number") < F.col("previous_sequence"))
                .select("hub", "consumer_group", "partition", "updated_time", "sequence_number",
                        "previous_sequence"))

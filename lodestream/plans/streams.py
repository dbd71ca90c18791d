"""Stream-only jobs: envelope reads, event tails, windowed counts, resend dropping, index follow.

Each job runs as a Structured Streaming query with a checkpoint, drains what is
available and returns its sink read back.  A job given the ``folder`` of an
earlier run goes on where that run ended; without one it starts a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from .. import session
from ..functions import payloads
from ..functions.rows import filter_computed
from ..operators import records as R
from ..operators import resends
from ..sources import hub
from ..sources.tables import stream_table, table_path
from ..streaming import ingest, sinks
from .search import HIT_SCHEMA, decoded_field


def _drain(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def envelope_read(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The event stream read with its declared envelope schema, exactly as delivered."""
    session.prepare(spark)
    folder = folder or session.run_folder(spark, "envelopes")
    stream = hub.message_stream(spark, root, hub.ENVELOPE_SCHEMA)
    _drain(stream.writeStream.format("parquet").option("path", f"{folder}/rows"), f"{folder}/checkpoint")
    return spark.read.schema(hub.ENVELOPE_SCHEMA).parquet(f"{folder}/rows")


TAIL_LINE = 'Received the event: "%s" from the partition with ID: "%s"'


def tail_lines(df: DataFrame) -> DataFrame:
    """One line per decodable event with its body and partition id."""
    decoded = filter_computed(df.select(*hub.POSITION, payloads.decode_utf8("body").alias("text")),
                              F.col("text").isNotNull())
    return decoded.select(*hub.POSITION, F.format_string(TAIL_LINE, F.col("text"), F.col("partition")).alias("line"))


def event_tail(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """A running tail of all hubs: one text line per event, appended to a text sink."""
    session.prepare(spark)
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    folder = folder or session.run_folder(spark, "event-tail")
    stream = hub.message_stream(spark, root)

    def handle(batch, batch_id):
        fresh = ingest.unseen(batch, f"{folder}/positions", batch_id).persist()
        lines = tail_lines(fresh).persist()
        try:
            lines.select("line").write.mode("overwrite").text(f"{folder}/tail/batch_id={batch_id}")
            sinks.write_batch_partition(lines, f"{folder}/rows", "tail", batch_id)
            ingest.remember(fresh, f"{folder}/positions", batch_id)
        finally:
            fresh.unpersist()
            lines.unpersist()

    _drain(stream.writeStream.foreachBatch(handle), f"{folder}/checkpoint")
    schema = "hub STRING, partition STRING, sequence_number BIGINT, line STRING, writer STRING, batch_id BIGINT"
    return spark.read.schema(schema).parquet(f"{folder}/rows").select(*hub.POSITION, "line")


WINDOW = "5 minutes"


def windowed_record_counts_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Streaming count of diagnostic records per five-minute event-time window and level.

    Each micro-batch adds its own counts, and a window's count is their sum.  So
    a record still lands in its window however late it comes, and a restart
    keeps the counts.
    """
    session.prepare(spark)
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    folder = folder or session.run_folder(spark, "record-windows")
    stream = hub.message_stream(spark, root).filter(F.col("hub") == "wad")

    def handle(batch, batch_id):
        fresh = ingest.unseen(batch, f"{folder}/positions", batch_id).persist()
        try:
            good = payloads.keep_good(payloads.with_classification(fresh, shape=payloads.OBJECT))
            recs = R.with_record_columns(R.explode_records(good.select("doc")), ["record_time", "level"])
            counts = (recs.filter(F.col("record_time").isNotNull())
                          .groupBy(F.window("record_time", WINDOW), "level").agg(F.count(F.lit(1)).alias("records")))
            out = counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                                "level", "records")
            sinks.write_batch_partition(out, f"{folder}/counts", "windows", batch_id)
            ingest.remember(fresh, f"{folder}/positions", batch_id)
        finally:
            fresh.unpersist()

    _drain(stream.writeStream.foreachBatch(handle), f"{folder}/checkpoint")
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, level STRING, records BIGINT, writer STRING, batch_id BIGINT"
    return (spark.read.schema(schema).parquet(f"{folder}/counts").groupBy("window_start", "window_end", "level")
            .agg(F.sum("records").alias("records")))


def stream_drop_resent_bodies(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Drop messages a producer resent with the same body shortly after the original.

    Bodies are told apart by their SHA-256, and each hub's are dealt to a fixed
    number of state keys by it, as every key has a cost of its own.
    State per key is the times kept in its last week.  A replayed message has the
    time of its original, so the same rule drops it.
    """
    session.prepare(spark)
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    folder = folder or session.run_folder(spark, "resends")
    session.prefer_disk_state(spark)
    stream = hub.message_stream(spark, root)
    with_body = stream.filter(F.col("body").isNotNull()).select(
        *hub.POSITION, "enqueued_time", F.unhex(F.sha2("body", 256)).alias("digest"))
    with_body = with_body.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(resends.BUCKETS)))
    kept = with_body.groupBy("hub", "bucket").applyInPandasWithState(
        resends.keep_first_sends, resends.OUTPUT_SCHEMA, resends.STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout)
    nulls = stream.filter(F.col("body").isNull()).select(*hub.POSITION, "enqueued_time").dropDuplicates(hub.POSITION)
    out = kept.unionByName(nulls)
    _drain(out.writeStream.format("parquet").option("path", f"{folder}/kept"), f"{folder}/checkpoint")
    return spark.read.schema(resends.OUTPUT_SCHEMA).parquet(f"{folder}/kept")


def index_stream_read(spark: SparkSession, root: str, index: str = "diag-raw", folder: str | None = None) -> DataFrame:
    """Follow an append-only index export as a stream; every document is emitted once.

    The file source records consumed files in the checkpoint and the file sink
    commits each batch once, so a restart repeats no document.
    """
    session.prepare(spark)
    folder = folder or session.run_folder(spark, "index-follow")
    stream = stream_table(spark, table_path(root, "index_hits"), HIT_SCHEMA)
    out = stream.filter(F.col("index_name") == index).select("doc_id", decoded_field().alias("decoded_field"))
    _drain(out.writeStream.format("parquet").option("path", f"{folder}/rows"), f"{folder}/checkpoint")
    return spark.read.schema("doc_id STRING, decoded_field STRING").parquet(f"{folder}/rows")

# Reference SQL: the envelope columns of every landed row, replays included.
ENVELOPE_READ_SQL = """
SELECT hub, "partition", "offset", sequence_number, enqueued_time, body FROM hub_messages
"""

"""Streaming ingestion jobs, run to completion over the landed stream.

Each job reads the messages table as a file stream, drains what is available
and returns its target read back.  On a live hub the same function runs with a
continuous trigger against the hub's stream.  With the ``folder`` of an earlier
run, a job goes on where that run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import payloads
from ..functions import values as V
from ..sources import hub
from ..streaming import ingest, sinks
from .common import RUN_CLOCK

COLLECTION_COLUMNS = ["partition", "sequence_number", "_key", "processor", "date_processed", "document"]


def _run_feed(spark: SparkSession, root: str, feed: ingest.Feed, stream: DataFrame | None = None,
              after_write=None, folder: str | None = None) -> ingest.FeedFolders:
    session.prepare(spark)
    folders = ingest.FeedFolders(folder or session.run_folder(spark, f"feed-{feed.name}"), root.rstrip("/"))
    if stream is None:
        stream = hub.message_stream(spark, root, max_files_per_trigger=feed.max_files_per_trigger)
    return ingest.run(spark, stream, feed, folders, after_write)


def activity_log_ingest(spark: SparkSession, root: str, clock: str = RUN_CLOCK, folder: str | None = None) -> DataFrame:
    """Activity-log messages into collection aclog_docs, one stamped document per valid object."""
    f = _run_feed(spark, root, ingest.Feed("aclog", "aclog", payloads.OBJECT, "aclog_docs", clock=clock), folder=folder)
    return ingest.read_collection(spark, f).select(*COLLECTION_COLUMNS)


def linux_diag_ingest(spark: SparkSession, root: str, clock: str = RUN_CLOCK, folder: str | None = None) -> DataFrame:
    """Linux syslog messages into collection lad_docs."""
    f = _run_feed(spark, root, ingest.Feed("lad", "lad", payloads.OBJECT, "lad_docs", clock=clock), folder=folder)
    return ingest.read_collection(spark, f).select(*COLLECTION_COLUMNS)


def windows_documents(df: DataFrame) -> DataFrame:
    """Collection rows of the Windows feed with the length of each records list."""
    records = V.field(F.parse_json("document"), "$.records").try_cast("array<variant>")
    return df.select("partition", "sequence_number", "_key", "processor", "date_processed",
                     F.array_size(records).cast("int").alias("record_count"), "document")


def windows_diag_ingest(spark: SparkSession, root: str, clock: str = RUN_CLOCK, folder: str | None = None) -> DataFrame:
    """Windows diagnostic messages into collection wad_docs, records kept whole."""
    f = _run_feed(spark, root, ingest.Feed("wad", "wad", payloads.OBJECT, "wad_docs", clock=clock), folder=folder)
    return windows_documents(ingest.read_collection(spark, f))


def flow_log_ingest(spark: SparkSession, root: str, clock: str = RUN_CLOCK, folder: str | None = None) -> DataFrame:
    """Flow-log array messages into collection nw_docs, one document per element."""
    f = _run_feed(spark, root, ingest.Feed("nw", "nw", payloads.ARRAY, "nw_docs", clock=clock), folder=folder)
    return ingest.read_collection(spark, f).select(
        "partition", "sequence_number", "element_pos", "_key", "processor", "date_processed", "document")


def raw_stream_to_index(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Windows diagnostic messages into index diag-raw as raw text, neither parsed nor stamped."""
    f = _run_feed(spark, root, ingest.Feed("wad_raw", "wad", payloads.RAW, "diag-raw", snapshot=False), folder=folder)
    return ingest.read_raw(spark, f).select("partition", "sequence_number", "decoded_field")


def batch_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each micro-batch's id and message count (before arrays are split), for the flow-log feed."""
    f = _run_feed(spark, root, ingest.Feed("nw", "nw", payloads.ARRAY, "nw_docs", clock=RUN_CLOCK))
    return ingest.read_batch_log(spark, f).select("batch_id", "messages", "documents", "bad")


def last_batch_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot left by the activity-log ingest: the raw bodies of its last batch."""
    f = _run_feed(spark, root, ingest.Feed("aclog", "aclog", payloads.OBJECT, "aclog_docs", clock=RUN_CLOCK))
    schema = "hub string, partition string, sequence_number bigint, payload string"
    return spark.read.schema(schema).json(f.snapshot)


def collection_write_replay(spark: SparkSession, root: str, clock: str = RUN_CLOCK) -> DataFrame:
    """Write the flow-log documents twice under one batch id; the collection keeps one copy."""
    session.prepare(spark)
    feed = ingest.Feed("nw", "nw", payloads.ARRAY, "nw_docs", clock=clock)
    docs = ingest.ingest_batch(hub.messages(spark, root, hub.ENVELOPE_SCHEMA), feed)
    folder = session.run_folder(spark, "collection-replay")
    for _ in range(2):
        sinks.write_batch_partition(docs, folder, "replay", 0)
    return sinks.read_back(spark, folder, ingest.DOCUMENT_SCHEMA).select(
        "partition", "sequence_number", "element_pos", "_key", "document")


def feeds_from_config(cfg_rows, clock: str | None = None) -> list:
    """Feed settings from the rows of the settings table that name a hub."""
    feeds = []
    for r in cfg_rows:
        if r["hub"] is None:
            continue
        feed = ingest.Feed(r["feed"], r["hub"], r["body_shape"] or "", r["target_name"] or "", clock=clock,
                           snapshot=r["target_kind"] == "collection")
        feed.validate()
        feeds.append((feed, r["target_kind"]))
    return feeds


def _run_configured_feeds(spark: SparkSession, root: str, clock: str):
    """Start one stream per configured feed, wait for all; returns (settings, [(feed, folders)])."""
    from .messages import MAX_FEEDS, feed_config
    session.prepare(spark)
    cfg = feed_config(spark, root)
    # The settings table names one stream per row; each starts a query from the driver.
    rows = cfg.limit(MAX_FEEDS + 1).collect()
    if len(rows) > MAX_FEEDS:
        raise ValueError(f"more than {MAX_FEEDS} feeds configured")
    feeds = feeds_from_config(rows, clock)
    stream = hub.message_stream(spark, root)
    started = []
    for feed, _ in feeds:
        folders = ingest.FeedFolders(session.run_folder(spark, f"feed-{feed.name}"), root.rstrip("/"))
        started.append((feed, folders, ingest.start(stream, feed, folders)))
    for *_, q in started:
        q.awaitTermination()
    return cfg, [(feed, folders) for feed, folders, _ in started]


def _batch_logs(spark: SparkSession, ran) -> DataFrame:
    logs = [ingest.read_batch_log(spark, folders).withColumn("feed", F.lit(feed.name)) for feed, folders in ran]
    out = logs[0]
    for log in logs[1:]:
        out = out.unionByName(log)
    return out


def run_all_feeds(spark: SparkSession, root: str, clock: str = RUN_CLOCK) -> DataFrame:
    """Run every configured stream feed and report documents written and bad messages.

    Settings are validated for all feeds before any stream starts; each feed
    gets its own checkpoint and target, and the streams run concurrently.
    """
    cfg, ran = _run_configured_feeds(spark, root, clock)
    totals = _batch_logs(spark, ran).groupBy("feed").agg(
        F.sum("messages").cast("bigint").alias("messages"), F.sum("bad").cast("bigint").alias("bad"),
        F.sum("documents").cast("bigint").alias("documents"))
    names = spark.createDataFrame([(feed.name,) for feed, _ in ran], "feed string")
    return (names.join(totals, "feed", "left").join(cfg.select("feed", "target_kind", "target_name"), "feed")
                 .select("feed", "target_kind", "target_name",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("messages", "bad", "documents")]))


def feed_throughput_by_batch(spark: SparkSession, root: str, clock: str = RUN_CLOCK) -> DataFrame:
    """Messages, documents and bad messages per feed and micro-batch, with each batch's enqueue-time span.

    Runs every configured feed like :func:`run_all_feeds` and lists their batch
    logs, so a drop in documents or a rise in bad messages shows up at the
    batch where it began.
    """
    _, ran = _run_configured_feeds(spark, root, clock)
    return _batch_logs(spark, ran).select("feed", "batch_id", "first_enqueued", "last_enqueued", "messages",
                                          "documents", "bad")

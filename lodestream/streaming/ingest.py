"""Feed ingestion: stream messages into a document collection, replay-safe.

One job per feed.  Each micro-batch is deduplicated by position, classified
against the feed's body shape and written to four places, each replaced per
(writer, batch_id) so a batch that is retried after a failure leaves exactly
one copy:

* the collection: one stamped document per object message or array element;
* the quarantine: each bad message with position, raw bytes and reason;
* the batch log: the batch id with its message, document and bad counts
  (messages are counted before arrays are split) and its enqueue-time span;
* the snapshot: the batch's raw bodies (object feeds) or stamped documents
  (array feeds), overwritten so only the last batch remains.

Progress is kept in the stream checkpoint, so a restart resumes after the last
committed batch.  Document keys derive from the stream position, so a re-run
batch writes the same keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from .. import session
from ..functions import documents as D
from ..functions import payloads
from ..sources import hub
from ..functions import values as V
from . import sinks
from .keyed_index import KeyedIndex

DOCUMENT_SCHEMA = StructType([
    StructField("hub", StringType()), StructField("partition", StringType()),
    StructField("sequence_number", LongType()), StructField("element_pos", IntegerType()),
    StructField("enqueued_time", TimestampType()),
    StructField("_key", StringType()), StructField("processor", StringType()),
    StructField("date_processed", StringType()), StructField("document", StringType()),
    StructField("writer", StringType()), StructField("batch_id", LongType()),
])
DOCUMENT_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in DOCUMENT_SCHEMA.fields)

QUARANTINE_SCHEMA = StructType([
    StructField("hub", StringType()), StructField("partition", StringType()),
    StructField("sequence_number", LongType()), StructField("enqueued_time", TimestampType()),
    StructField("reason", StringType()), StructField("body", BinaryType()),
    StructField("writer", StringType()), StructField("batch_id", LongType()),
])

BATCH_LOG_SCHEMA = StructType([
    StructField("messages", LongType()), StructField("documents", LongType()),
    StructField("bad", LongType()), StructField("first_enqueued", TimestampType()),
    StructField("last_enqueued", TimestampType()), StructField("writer", StringType()),
    StructField("batch_id", LongType()),
])

POSITION_SCHEMA = "hub STRING, partition STRING, sequence_number BIGINT, writer STRING, batch_id BIGINT"

RAW_SCHEMA = StructType([
    StructField("hub", StringType()), StructField("partition", StringType()),
    StructField("sequence_number", LongType()), StructField("decoded_field", StringType()),
    StructField("writer", StringType()), StructField("batch_id", LongType()),
])

RAW_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)


class BadMessageError(ValueError):
    """A feed set to fail on bad messages met one; its position and reason are in the message."""


@dataclass
class Feed:
    """Settings of one feed: its hub, body shape and target."""
    name: str
    hub: str
    shape: str = payloads.OBJECT
    target: str = ""
    database: str = "telemetry"
    processor: str = D.PROCESSOR_LABEL
    clock: str | None = None
    snapshot: bool = True
    max_files_per_trigger: int | None = None
    # Further targets, each called as sink(documents, batch_id) with the batch's
    # written documents, e.g. a document store or search index writer.
    extra_sinks: tuple = ()
    # "quarantine" writes bad messages to the quarantine table and goes on;
    # "fail" stops the stream at the first batch holding one, writing nothing.
    on_error: str = "quarantine"
    # "position": keys derived from the stream position (stable across retries);
    # "random": a UUIDv4 per document.  A retried batch then gets new keys, but
    # it still replaces its own batch partition, so no copy is left behind.
    key_mode: str = "position"
    # With an id field, the target is an index by that top-level field: later
    # messages win per field, and an object without such an id is bad.
    id_field: str | None = None
    # Keep each partition's last position and counts after every written batch.
    track: bool = False

    def validate(self) -> None:
        problems = [n for n, v in (("name", self.name), ("hub", self.hub), ("target", self.target)) if not v]
        if self.shape not in (payloads.OBJECT, payloads.ARRAY, payloads.RAW):
            problems.append(f"body shape {self.shape!r}")
        if self.on_error not in ("quarantine", "fail"):
            problems.append(f"on_error {self.on_error!r}")
        if self.key_mode not in ("position", "random"):
            problems.append(f"key_mode {self.key_mode!r}")
        if self.id_field and self.shape != payloads.OBJECT:
            problems.append(f"id_field {self.id_field!r} for messages that aren't objects")
        if problems:
            raise ValueError(f"feed {self.name!r} is missing or has invalid settings: {', '.join(problems)}")


@dataclass
class FeedFolders:
    """Where one run of a feed keeps its target, side tables and checkpoint.

    ``source`` names the stream that it reads.  Runs over the same source store each message once in the feed's target;
    without a name, a run's source is its own.
    """
    root: str
    source: str = ""
    collection: str = field(init=False)
    quarantine: str = field(init=False)
    batches: str = field(init=False)
    snapshot: str = field(init=False)
    positions: str = field(init=False)
    progress: str = field(init=False)
    # The named table behind ``collection``, once the feed has started, and whether earlier runs have read its source.
    target: sinks.Target | KeyedIndex | None = field(init=False, default=None)
    repeats: bool = field(init=False, default=False)
    checkpoint: str = field(init=False)

    def __post_init__(self):
        self.collection = f"{self.root}/collection"
        self.quarantine = f"{self.root}/quarantine"
        self.batches = f"{self.root}/batches"
        self.snapshot = f"{self.root}/snapshot"
        self.positions = f"{self.root}/positions"
        self.progress = f"{self.root}/progress"
        self.checkpoint = f"{self.root}/checkpoint"

    @property
    def writer(self) -> str:
        """Writer id tied to the checkpoint: batch ids restart under a new checkpoint."""
        return sinks.writer_id(self.source or self.root, self.checkpoint)


def documents(classified: DataFrame, feed: Feed) -> DataFrame:
    """Stamped documents of the good rows of a classified batch."""
    good = payloads.keep_good(classified)
    if feed.shape == payloads.ARRAY:
        good = good.select("*", F.posexplode(F.col("doc").try_cast("array<variant>"))
                           .alias("element_pos", "element")).drop("doc").withColumnRenamed("element", "doc")
    else:
        good = good.withColumn("element_pos", F.lit(0))
    if feed.key_mode == "random":
        # Drawn once per row in its own projection, so the key column and the
        # document's _key agree; the optimizer does not copy a random value.
        good = good.withColumn("_key", D.random_key())
    else:
        good = good.withColumn("_key", D.position_key("hub", "partition", "sequence_number", "element_pos"))
    return good.select(
        "hub", "partition", "sequence_number", F.col("element_pos").cast("int").alias("element_pos"),
        "enqueued_time", "_key", F.lit(feed.processor).alias("processor"),
        D.processed_at(feed.clock).alias("date_processed"),
        D.stamp(F.col("doc"), F.col("_key"), feed.clock, feed.processor).alias("document"))


def raw_rows(classified: DataFrame) -> DataFrame:
    """Rows of a raw feed: the decoded text of every decodable body, untouched."""
    return payloads.keep_good(classified).select(
        "hub", "partition", "sequence_number", F.col("text").alias("decoded_field"))


def bad_rows(classified: DataFrame) -> DataFrame:
    return payloads.keep_bad(classified).select(
        "hub", "partition", "sequence_number", "enqueued_time", "reason", "body")


def classify(batch: DataFrame, feed: Feed) -> DataFrame:
    rows = payloads.with_classification(batch, body="body", shape=feed.shape)
    if feed.id_field:
        rows = rows.withColumn("doc_id", V.as_string(V.top_field("doc", feed.id_field)))
        unnamed = F.col("reason").isNull() & (F.coalesce("doc_id", F.lit("")) == "")
        rows = rows.withColumn("reason", F.when(unnamed, payloads.MISSING_ID).otherwise(F.col("reason")))
    return rows


def keyed_documents(classified: DataFrame) -> DataFrame:
    """Good objects by id, with the position that orders them: (doc_id, position, doc)."""
    return payloads.keep_good(classified).select(
        "doc_id", F.struct("enqueued_time", "partition", "sequence_number").alias("position"), "doc")


def partition_progress(classified: DataFrame, feed: Feed) -> DataFrame:
    """Per stream partition: the last position of a batch, and its messages, bad messages and documents."""
    of_one = F.array_size(F.col("doc").try_cast("array<variant>")) if feed.shape == payloads.ARRAY else F.lit(1)
    return classified.groupBy("hub", "partition").agg(
        F.max("sequence_number").alias("last_sequence"), F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNotNull()).alias("bad"),
        F.sum(F.when(F.col("reason").isNull(), of_one).otherwise(0)).cast("bigint").alias("documents"))


def process_batch(batch: DataFrame, batch_id: int, feed: Feed, folders: FeedFolders, after_write=None) -> None:
    """Write one micro-batch to the collection, quarantine, batch log and snapshot.

    The batch is classified once and kept for the two writes.  Message,
    document and bad counts are observed on the writes themselves, so the
    batch log costs no extra pass over the data.
    """
    spark = batch.sparkSession
    session.prepare(spark)
    fresh = unseen(batch, folders.positions, batch_id)
    cached = classify(fresh, feed).persist()
    try:
        if feed.on_error == "fail":
            first_bad = bad_rows(cached) \
                .orderBy("enqueued_time", "partition", "sequence_number").first()
            if first_bad is not None:
                raise BadMessageError(f"feed {feed.name!r} batch {batch_id}: message at partition "
                                      f"{first_bad['partition']} sequence {first_bad['sequence_number']} "
                                      f"is bad ({first_bad['reason']})")
        seen, docs_n, bad_n = Observation(), Observation(), Observation()
        c = cached.observe(seen, F.count(F.lit(1)).alias("n"), F.min("enqueued_time").alias("first"),
                           F.max("enqueued_time").alias("last"))
        writer = folders.writer
        if feed.id_field:
            out = keyed_documents(c)
        else:
            out = raw_rows(c) if feed.shape == payloads.RAW else documents(c, feed)
        out = out.observe(docs_n, F.count(F.lit(1)).alias("n"))
        if folders.target is None:
            sinks.write_batch_partition(out, folders.collection, writer, batch_id)
        elif feed.id_field:
            folders.target.upsert(out, batch_id)
        else:
            if folders.repeats:
                out = folders.target.absent(out, hub.POSITION, writer, "sequence_number")
            folders.target.write_batch(out, writer, batch_id)
        remember(cached, folders.positions, batch_id)
        if feed.track:
            sinks.write_batch_partition(partition_progress(cached, feed), folders.progress, writer, batch_id)
        sinks.write_batch_partition(bad_rows(cached).observe(bad_n, F.count(F.lit(1)).alias("n")),
                                    folders.quarantine, writer, batch_id)
        got = seen.get
        counts = spark.createDataFrame(
            [(got["n"], docs_n.get["n"], bad_n.get["n"], got["first"], got["last"])],
            "messages bigint, documents bigint, bad bigint, first_enqueued timestamp, last_enqueued timestamp")
        sinks.write_batch_partition(counts, folders.batches, writer, batch_id)
        if feed.extra_sinks:
            mine = (F.col("writer") == writer) & (F.col("batch_id") == batch_id)
            target_schema = RAW_SCHEMA if feed.shape == payloads.RAW else DOCUMENT_SCHEMA
            written = sinks.read_back(spark, folders.collection, target_schema).filter(mine)
            for extra in feed.extra_sinks:
                extra(written.drop("writer", "batch_id"), batch_id)
        if feed.snapshot:
            if feed.shape == payloads.ARRAY:
                snap = documents(cached, feed)
            else:
                snap = cached.filter(F.col("text").isNotNull()).select("hub", "partition", "sequence_number",
                                                                       F.col("text").alias("payload"))
            sinks.overwrite_snapshot(snap, folders.snapshot)
        if after_write is not None:
            after_write(batch_id)
    finally:
        cached.unpersist()


def unseen(batch: DataFrame, positions: str, batch_id: int) -> DataFrame:
    """One row for each position of a micro-batch that no earlier batch held, however late it comes.

    Positions already taken are kept in the folder ``positions``.  Only files that overlap the batch's range of sequence
    numbers are read from it.
    """
    fresh = batch.dropDuplicates(hub.POSITION)
    if batch_id == 0:
        return fresh
    low, high = batch.agg(F.min("sequence_number"), F.max("sequence_number")).first()
    taken = sinks.read_back(batch.sparkSession, positions, POSITION_SCHEMA).filter(
        (F.col("batch_id") != batch_id) & F.col("sequence_number").between(low, high))
    return fresh.join(taken.select(*hub.POSITION), hub.POSITION, "left_anti")


def remember(batch: DataFrame, positions: str, batch_id: int) -> None:
    """Keep a batch's positions for :func:`unseen`; a batch that is run again replaces its own."""
    rows = batch.select(*hub.POSITION).sortWithinPartitions("sequence_number")
    sinks.write_batch_partition(rows, positions, "positions", batch_id)


def start(stream: DataFrame, feed: Feed, folders: FeedFolders, after_write=None, available_now: bool = True):
    """Start the feed's streaming query (drain what is available when ``available_now``)."""
    feed.validate()
    spark = stream.sparkSession
    session.prepare(spark)
    # A batch without new data would log an empty batch and blank the snapshot.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    if feed.id_field:
        folders.target = KeyedIndex(spark, feed.database, f"{feed.target}_by_id", folders.collection, folders.writer)
    else:
        ddl = RAW_DDL if feed.shape == payloads.RAW else DOCUMENT_DDL
        folders.target = sinks.Target(spark, feed.database, feed.target, folders.collection, ddl)
        folders.repeats = folders.target.has_earlier_runs(folders.writer)
    folders.collection = folders.target.location
    source = stream.filter(F.col("hub") == F.lit(feed.hub))
    writer = (source.writeStream.queryName(f"ingest_{feed.name}_{folders.writer}")
              .foreachBatch(lambda df, bid: process_batch(df, bid, feed, folders, after_write))
              .option("checkpointLocation", folders.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run(spark: SparkSession, stream: DataFrame, feed: Feed, folders: FeedFolders, after_write=None) -> FeedFolders:
    """Drain the stream for one feed and wait for it to finish."""
    q = start(stream, feed, folders, after_write)
    q.awaitTermination()
    return folders


def read_collection(spark: SparkSession, folders: FeedFolders) -> DataFrame:
    """What the feed's target holds of the run's source."""
    return folders.target.of_source(folders.writer)


read_raw = read_collection


def read_quarantine(spark: SparkSession, folders: FeedFolders) -> DataFrame:
    return sinks.read_back(spark, folders.quarantine, QUARANTINE_SCHEMA)


def read_batch_log(spark: SparkSession, folders: FeedFolders) -> DataFrame:
    return sinks.read_back(spark, folders.batches, BATCH_LOG_SCHEMA)


def ingest_batch(df: DataFrame, feed: Feed) -> DataFrame:
    """The same documents as the stream, computed over a static table in one pass."""
    session.prepare(df.sparkSession)
    msgs = hub.distinct_positions(df.filter(F.col("hub") == F.lit(feed.hub)))
    return documents(classify(msgs, feed), feed)


def compare_documents(left: DataFrame, right: DataFrame) -> DataFrame:
    """Positions present in either result, and whether both hold the same document.

    Documents are compared as JSON values (key order and spacing ignored).
    """
    def side(df, flag):
        return df.select("partition", "sequence_number",
                         F.to_json(F.parse_json("document")).alias(f"{flag}_doc"), F.lit(True).alias(f"in_{flag}"))

    both = side(left, "stream").join(side(right, "batch"), ["partition", "sequence_number"], "full")
    same = F.coalesce(F.col("stream_doc") == F.col("batch_doc"), F.lit(False))
    return both.select("partition", "sequence_number",
                       F.coalesce("in_stream", F.lit(False)).alias("in_stream"),
                       F.coalesce("in_batch", F.lit(False)).alias("in_batch"), same.alias("same_document"))

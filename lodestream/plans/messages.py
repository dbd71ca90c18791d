"""Message-level jobs: decoding, validation, quarantine and producer-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .. import session
from ..functions import documents as D
from ..functions import payloads
from ..functions import values as V
from ..functions.rows import filter_computed
from ..operators import messages as M
from ..sources import hub
from ..sources.tables import read_table, table_path
from ..streaming import sinks
from .common import RUN_CLOCK, array_documents, hub_messages, object_documents

POS = hub.POSITION

FEED_SCHEMA = StructType([
    StructField("feed", StringType()), StructField("hub", StringType()),
    StructField("consumer_group", StringType()), StructField("target_kind", StringType()),
    StructField("target_name", StringType()), StructField("body_shape", StringType()),
    StructField("start_position", StringType()), StructField("id_field", StringType()),
])

# The settings table has one row per feed; refuse to broadcast it beyond this.
MAX_FEEDS = 10_000


def feed_config(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "feed_config"), FEED_SCHEMA)


def feed_shapes(spark: SparkSession, root: str) -> DataFrame:
    """(hub, shape): the declared body shape of the feed named like each hub."""
    cfg = feed_config(spark, root).select(F.col("feed").alias("hub"), F.col("body_shape").alias("shape"))
    return sinks.broadcast_checked(cfg, MAX_FEEDS)


def _classified(spark: SparkSession, root: str, keep=()) -> DataFrame:
    df = hub_messages(spark, root, None, POS + list(keep) + ["body"])
    df = df.join(feed_shapes(spark, root), "hub", "left")
    return payloads.with_classification(df, body="body", shape=F.col("shape"))


def decode_body(spark: SparkSession, root: str) -> DataFrame:
    """Every body as UTF-8 text (null when null or undecodable), per position."""
    df = hub_messages(spark, root, None, POS + ["body"])
    return hub.distinct_positions(df.select(*POS, payloads.decode_utf8("body").alias("decoded_field")))


def validate_messages(spark: SparkSession, root: str) -> DataFrame:
    """Good or bad for the feed's declared shape, with the first reason that applies."""
    c = _classified(spark, root)
    out = c.select(*POS, F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
                   "reason")
    return hub.distinct_positions(out)


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bad messages with position, enqueue time, reason and raw bytes."""
    c = payloads.keep_bad(_classified(spark, root, keep=("enqueued_time",)))
    return hub.distinct_positions(c.select(*POS, "enqueued_time", "reason", "body"))


def bad_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every bad message to a quarantine table and read it back."""
    folder = session.run_folder(spark, "quarantine")
    sinks.write_table(quarantine_rows(spark, root), folder)
    return spark.read.schema(quarantine_rows(spark, root).schema).parquet(folder)


REPROCESSED_SCHEMA = ("hub STRING, partition STRING, sequence_number BIGINT, element_pos INT, previous_reason STRING, "
                      "_key STRING, processor STRING, date_processed STRING, document STRING")


def quarantine_reprocess(spark: SparkSession, root: str, clock: str = RUN_CLOCK) -> DataFrame:
    """Re-run quarantined messages with a parser that accepts a leading byte-order mark.

    Some producers prefix bodies with a UTF-8 byte-order mark, which the strict
    rules reject.  Quarantined object and array messages are parsed again with
    one leading mark removed.  Those that are now good become stamped
    documents under the keys their positions would have had from the start,
    so moving them into the collection adds no duplicates.  The rest stay in a
    new quarantine table with their reason.
    """
    q = quarantine_rows(spark, root).join(feed_shapes(spark, root), "hub", "left") \
        .filter(F.col("shape").isin(payloads.OBJECT, payloads.ARRAY))
    repaired = q.select(*POS, "shape", F.col("reason").alias("previous_reason"),
                        payloads.strip_leading_bom("body").alias("body"))
    c = payloads.with_classification(repaired, body="body", shape=F.col("shape")).persist()
    try:
        good = payloads.keep_good(c)
        items = F.when(F.col("shape") == F.lit(payloads.ARRAY), F.col("doc").try_cast("array<variant>")) \
            .otherwise(F.array(F.col("doc")))
        elements = good.select(*POS, "previous_reason", F.posexplode(items).alias("element_pos", "element"))
        key = D.position_key("hub", "partition", "sequence_number", "element_pos")
        docs = elements.select(*POS, F.col("element_pos").cast("int").alias("element_pos"), "previous_reason",
                               key.alias("_key"), F.lit(D.PROCESSOR_LABEL).alias("processor"),
                               D.processed_at(clock).alias("date_processed"),
                               D.stamp(F.col("element"), key, clock).alias("document"))
        folder = session.run_folder(spark, "reprocessed")
        sinks.write_table(docs, f"{folder}/collection")
        still_bad = payloads.keep_bad(c).select(*POS, "reason", "body")
        sinks.write_table(still_bad, f"{folder}/quarantine")
    finally:
        c.unpersist()
    return spark.read.schema(REPROCESSED_SCHEMA).parquet(f"{folder}/collection")


def bad_message_rate_by_hub_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of bad messages per feed."""
    c = _classified(spark, root, keep=("enqueued_time",))
    flags = hub.distinct_positions(c.select(*POS, F.to_date("enqueued_time").alias("day"),
                                            F.col("reason").isNotNull().alias("is_bad")))
    agg = flags.groupBy("hub", "day").agg(F.count(F.lit(1)).alias("messages"),
                                          F.count_if("is_bad").alias("bad"))
    return agg.withColumn("bad_ratio", (F.col("bad") / F.col("messages")).cast("double"))


def bad_reasons_by_hub_day(spark: SparkSession, root: str) -> DataFrame:
    """Bad messages per feed, UTC enqueue day and reason, to tell producer faults apart.

    A rising count of one reason (truncation, wrong shape, invalid UTF-8) points
    at one kind of producer fault; the daily bad share alone does not.
    """
    c = payloads.keep_bad(_classified(spark, root, keep=("enqueued_time",)))
    bad = hub.distinct_positions(c.select(*POS, F.to_date("enqueued_time").alias("day"), "reason"))
    return bad.groupBy("hub", "day", "reason").agg(F.count(F.lit(1)).alias("messages"))


def dedupe_replayed_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per position with how many copies arrived."""
    df = hub_messages(spark, root, None, POS + ["enqueued_time", "body"])
    return df.groupBy(*POS).agg(F.count(F.lit(1)).alias("copies"),
                                F.first("enqueued_time").alias("enqueued_time"),
                                F.first("body").alias("body")) \
             .select(*POS, "enqueued_time", "copies", "body")


def duplicate_body_report(spark: SparkSession, root: str) -> DataFrame:
    """Bodies sent at two or more positions, identified by their SHA-256.

    Only the 32-byte digest crosses the shuffle, never the body itself.
    """
    df = hub_messages(spark, root, None, POS + ["enqueued_time", "body"]) \
        .filter(F.col("body").isNotNull() & (F.octet_length("body") > 0))
    pos = hub.distinct_positions(df.select(*POS, "enqueued_time", F.sha2("body", 256).alias("body_sha256")))
    return (pos.groupBy("hub", "body_sha256")
               .agg(F.count(F.lit(1)).alias("positions"), F.countDistinct("partition").alias("partitions"),
                    F.min("enqueued_time").alias("first_enqueued"), F.max("enqueued_time").alias("last_enqueued"))
               .filter(F.col("positions") >= 2))


def message_counts_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Partition skew report: messages, bytes and sequence range per hub partition."""
    df = hub_messages(spark, root, None, POS + ["enqueued_time", "body"])
    pos = hub.distinct_positions(df.select(*POS, "enqueued_time",
                                           F.coalesce(F.octet_length("body"), F.lit(0)).alias("size")))
    agg = pos.groupBy("hub", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("size").cast("bigint").alias("body_bytes"),
        F.min("sequence_number").alias("min_sequence"), F.max("sequence_number").alias("max_sequence"),
        F.min("enqueued_time").alias("first_enqueued"), F.max("enqueued_time").alias("last_enqueued"))
    total = F.sum("messages").over(Window.partitionBy("hub"))
    return agg.withColumn("share", (F.col("messages") / total).cast("double"))


def top_partition_keys(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Per feed, the producer keys sending the most messages.

    The ranking filter lets Spark keep only the top rows of each hub in every
    task before the shuffle (a partial group limit), and the hub totals come
    from a separate small aggregation, so no task receives a hub's every key.
    """
    df = hub_messages(spark, root, None, POS + ["partition_key"])
    counts = hub.distinct_positions(df).groupBy("hub", "partition_key").agg(F.count(F.lit(1)).alias("messages"))
    totals = counts.groupBy("hub").agg(F.sum("messages").alias("total"))
    by_count = Window.partitionBy("hub").orderBy(F.desc("messages"), F.asc_nulls_first("partition_key"))
    rank = F.row_number().over(by_count)
    ranked = counts.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.join(totals, "hub").select(
        "hub", F.col("rank").cast("int"), "partition_key", "messages",
        (F.col("messages") / F.col("total")).cast("double").alias("share"))


def ingestion_lag_by_hub_hour(spark: SparkSession, root: str, late_after: int = 3600) -> DataFrame:
    """Hourly delay between event time and arrival, per feed."""
    docs = object_documents(spark, root, ["aclog", "lad"])
    t = V.as_iso_time(V.field(F.col("doc"), "$.time"))
    rows = hub.distinct_positions(docs.select(*POS, "enqueued_time", t.alias("time"))
                                  .filter(F.col("time").isNotNull()))
    lag = ((F.unix_micros("enqueued_time") - F.unix_micros("time")) / F.lit(1_000_000.0)).cast("double")
    return (rows.withColumn("lag", lag)
                .groupBy("hub", F.date_trunc("hour", "enqueued_time").alias("hour"))
                .agg(F.count(F.lit(1)).alias("messages"), F.avg("lag").alias("avg_lag"),
                     F.max("lag").alias("max_lag"), F.count_if(F.col("lag") > late_after).alias("late")))


def message_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate body-size percentiles per feed (rank error well under 1%)."""
    df = hub_messages(spark, root, None, POS + ["body"]).filter(F.col("body").isNotNull())
    sizes = hub.distinct_positions(df.select(*POS, F.octet_length("body").cast("bigint").alias("size")))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], 10_000)
    return sizes.groupBy("hub").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")) \
        .select("hub", "messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))


def distinct_keys_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct producer keys per feed and day (HyperLogLog++, 1% error)."""
    df = hub_messages(spark, root, None, POS + ["enqueued_time", "partition_key"])
    pos = hub.distinct_positions(df.select(*POS, F.to_date("enqueued_time").alias("day"), "partition_key"))
    return pos.groupBy("hub", "day").agg(F.count(F.lit(1)).alias("messages"),
                                         F.approx_count_distinct("partition_key", 0.01).alias("distinct_keys"))


def stamp_documents(spark: SparkSession, root: str, clock: str = RUN_CLOCK) -> DataFrame:
    """Key, processor label and processing time for every position."""
    pos = hub.distinct_positions(hub_messages(spark, root, None, POS))
    return pos.select(*POS, D.position_key("hub", "partition", "sequence_number", F.lit(0)).alias("_key"),
                      F.lit(D.PROCESSOR_LABEL).alias("processor"), D.processed_at(clock).alias("date_processed"))


def row_to_document(spark: SparkSession, root: str) -> DataFrame:
    """Every envelope row as a JSON document keyed by column name, nulls kept."""
    cols = ["hub", "partition", "offset", "sequence_number", "enqueued_time", "partition_key", "content_type"]
    df = hub_messages(spark, root, None, cols)
    return df.select("hub", "partition", "sequence_number", D.row_document(*cols).alias("document"))


def set_document_fields(spark: SparkSession, root: str) -> DataFrame:
    """Set processor and source_hub on activity and syslog documents."""
    docs = object_documents(spark, root, ["aclog", "lad"], keep=())
    out = docs.select(*POS, D.to_json_text(D.set_fields(F.col("doc"), {
        "processor": F.lit(D.PROCESSOR_LABEL), "source_hub": F.col("hub")})).alias("document"))
    return hub.distinct_positions(out)


def serialize_document(spark: SparkSession, root: str) -> DataFrame:
    """Each object or array body rendered back to JSON text of the same value."""
    df = hub_messages(spark, root, None, POS + ["body"])
    text = payloads.decode_utf8("body")
    value = payloads.parse_exact(text)
    first = payloads.leading_char(text)
    out = df.select(*POS, F.when(first.isin("{", "["), F.to_json(value)).alias("json"))
    return hub.distinct_positions(filter_computed(out, F.col("json").isNotNull()))


def parse_typed_message(spark: SparkSession, root: str,
                        schema: StructType = StructType([StructField("time", StringType()),
                                                         StructField("level", StringType()),
                                                         StructField("resourceId", StringType())])) -> DataFrame:
    """Syslog bodies parsed against a fixed schema, undeclared fields dropped."""
    docs = object_documents(spark, root, ["lad"], keep=())
    typed = V.typed_fields(F.col("doc"), schema)
    return hub.distinct_positions(docs.select(*POS, *typed)).drop("hub")


def explode_json_array(spark: SparkSession, root: str) -> DataFrame:
    """One row per element of each flow-log array message, in order."""
    els = array_documents(spark, root, ["nw"], keep=())
    out = els.select(*POS, "element_pos", F.to_json("element").alias("element"))
    return hub.distinct_positions(out, ["element_pos"]).drop("hub")


def batch_payload_array(spark: SparkSession, root: str, chunk_size: int = 10_000) -> DataFrame:
    """Raw payloads gathered per partition and bounded sequence range, in order.

    A chunk spans ``chunk_size`` sequence numbers of one partition, so no list
    grows beyond that many bodies however large the stream.
    """
    df = hub_messages(spark, root, None, POS + ["body"])
    decoded = hub.distinct_positions(df.select(*POS, payloads.decode_utf8("body").alias("text")))
    pos = filter_computed(decoded, F.col("text").isNotNull())
    chunk = F.floor(F.col("sequence_number") / F.lit(chunk_size)).cast("bigint")
    lists = pos.groupBy("hub", "partition", chunk.alias("chunk")).agg(
        F.sort_array(F.collect_list(F.struct("sequence_number", "text"))).alias("items"))
    return lists.select("hub", "partition", "chunk", F.size("items").cast("bigint").alias("messages"),
                        F.transform("items", lambda x: x["text"]).alias("bodies"))


def resource_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Last time each resource was heard from on any feed."""
    from ..operators import records as R
    logs = object_documents(spark, root, ["aclog", "lad"], keep=())
    rid = V.as_string(V.field(F.col("doc"), "$.resourceId"))
    log_items = logs.select(*POS, F.lit(0).alias("item"),
                            F.upper(F.element_at(F.split(rid, "/"), -1)).alias("resource"),
                            V.as_iso_time(V.field(F.col("doc"), "$.time")).alias("time"))
    wad = object_documents(spark, root, ["wad"], keep=())
    recs = R.explode_records(wad)
    rec_items = recs.select(*POS, F.col("record_pos").alias("item"),
                            F.upper(V.as_string(V.field(F.col("rec"), "$.properties.RoleInstance"))).alias("resource"),
                            V.as_time(V.field(F.col("rec"), "$.time")).alias("time"))
    items = hub.distinct_positions(log_items.unionByName(rec_items), ["item"]) \
        .filter(F.col("resource").isNotNull() & (F.col("resource") != "") & F.col("time").isNotNull())
    best = F.min(F.struct((-F.unix_micros("time")).alias("neg_time"), F.col("hub").alias("hub")))
    agg = items.groupBy("resource").agg(best.alias("b"), F.max("time").alias("last_time"),
                                        F.count(F.lit(1)).alias("items"))
    return agg.select("resource", "last_time", F.col("b.hub").alias("last_hub"), "items")


DOCUMENT_SHAPES = {"aclog": payloads.OBJECT, "lad": payloads.OBJECT, "wad": payloads.OBJECT,
                   "nw": payloads.ARRAY}


def _document_fields(spark: SparkSession, root: str, keep=()) -> DataFrame:
    df = hub_messages(spark, root, list(DOCUMENT_SHAPES), POS + list(keep) + ["body"])
    docs = M.shaped_documents(df, DOCUMENT_SHAPES)
    fields = docs.select(*POS, *keep, "element_pos",
                         F.explode(D.as_object_map(F.col("document"))).alias("field", "value"))
    return fields.select(*POS, *keep, "element_pos", "field", V.json_type(F.col("value")).alias("json_type"))


def field_inventory_by_hub(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields each feed sends, their JSON types and how many documents carry them."""
    f = hub.distinct_positions(_document_fields(spark, root), ["element_pos", "field"])
    return f.groupBy("hub", "field", "json_type").agg(F.count(F.lit(1)).alias("documents"))


def schema_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """First and last day each top-level field was seen per feed, and on how many days."""
    f = _document_fields(spark, root, keep=("enqueued_time",)) \
        .select("hub", "field", F.to_date("enqueued_time").alias("day"))
    days = f.dropDuplicates(["hub", "field", "day"])
    return days.groupBy("hub", "field").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                            F.count(F.lit(1)).cast("int").alias("days"))


# Reference results as DuckDB SQL over the landed tables (views named like the tables).
DEDUPE_REPLAYED_MESSAGES_SQL = """
SELECT hub, "partition", sequence_number, any_value(enqueued_time) AS enqueued_time,
       count(*) AS copies, any_value(body) AS body
FROM hub_messages GROUP BY hub, "partition", sequence_number
"""

MESSAGE_COUNTS_BY_PARTITION_SQL = """
WITH pos AS (
  SELECT hub, "partition", sequence_number, any_value(enqueued_time) AS enqueued_time,
         any_value(coalesce(octet_length(body), 0)) AS size
  FROM hub_messages GROUP BY hub, "partition", sequence_number)
SELECT hub, "partition", count(*) AS messages, sum(size)::BIGINT AS body_bytes,
       min(sequence_number) AS min_sequence, max(sequence_number) AS max_sequence,
       min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued,
       count(*) / sum(count(*)) OVER (PARTITION BY hub) AS share
FROM pos GROUP BY hub, "partition"
"""

TOP_PARTITION_KEYS_SQL = """
WITH pos AS (SELECT DISTINCT hub, "partition", sequence_number, partition_key FROM hub_messages),
counts AS (SELECT hub, partition_key, count(*) AS messages FROM pos GROUP BY hub, partition_key),
ranked AS (
  SELECT hub, row_number() OVER (PARTITION BY hub ORDER BY messages DESC, partition_key ASC NULLS FIRST) AS rank,
         partition_key, messages, messages / sum(messages) OVER (PARTITION BY hub) AS share
  FROM counts)
SELECT hub, CAST(rank AS INTEGER) AS rank, partition_key, messages, share FROM ranked WHERE rank <= 20
"""

# Reference SQL: each distinct position's body as UTF-8 text, null when null or not valid UTF-8.
DECODE_BODY_SQL = """
SELECT DISTINCT hub, "partition", sequence_number, try(decode(body)) AS decoded_field FROM hub_messages
"""

# Reference SQL: bodies found at two or more distinct positions of a hub.
DUPLICATE_BODY_REPORT_SQL = """
SELECT hub, sha256(body) AS body_sha256, count(*) AS positions, count(DISTINCT "partition") AS partitions,
       min(enqueued_time) AS first_enqueued, max(enqueued_time) AS last_enqueued
FROM (SELECT DISTINCT hub, "partition", sequence_number, enqueued_time, body FROM hub_messages
      WHERE body IS NOT NULL AND octet_length(body) > 0) AS positions
GROUP BY hub, sha256(body) HAVING count(*) >= 2
"""

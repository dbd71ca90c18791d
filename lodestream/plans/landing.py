"""Landing-file jobs: blob versions, bad lines, the line stream and file ingestion.

File streams remember processed files in their checkpoint.  A re-listed blob
arrives as a new file version; its rows are written under the same
(path, line_no) keys and the target is read back keeping each path's newest
version, so a re-listing never duplicates a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import documents as D
from ..functions import payloads
from ..sources import landing as L
from ..streaming import sinks
from .common import RUN_CLOCK


def landing_file_versions(spark: SparkSession, root: str) -> DataFrame:
    """Blobs listed more than once and how many complete lines each new version added.

    Lines are counted where each file is read; only (path, time, length,
    count) rows are shuffled, never the file contents.
    """
    session.prepare(spark)
    f = L.json_files(L.files(spark, root))
    # Copies of a listing are equal rows, so counting before the dedupe is the
    # same and leaves the file contents out of the shuffle.
    v = f.select("path", "modification_time", "length", L.complete_line_count().alias("lines")).distinct()
    grouped = v.groupBy("path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_list(F.struct("modification_time", "length", "lines"))).alias("vs"))
    last = F.element_at("vs", -1)
    prev = F.when(F.size("vs") > 1, F.element_at("vs", -2)["lines"]).otherwise(F.lit(0))
    return grouped.select("path", "versions", last["modification_time"].alias("latest_time"),
                          last["length"].alias("latest_length"), last["lines"].alias("latest_lines"),
                          (last["lines"] - prev).cast("bigint").alias("new_lines"))


def _line_objects(lines: DataFrame) -> DataFrame:
    value = payloads.parse_exact(F.col("line"))
    ok = value.isNotNull() & (payloads.leading_char(F.col("line")) == F.lit("{"))
    return lines.withColumn("doc", F.when(ok, value))


def landing_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the newest file versions that are not exactly one JSON object; quarantined."""
    session.prepare(spark)
    latest = L.latest_versions(L.json_files(L.files(spark, root)))
    bad = _line_objects(L.lines(latest)).filter(F.col("doc").isNull()).select("path", "line_no", "line")
    folder = session.run_folder(spark, "landing-quarantine")
    sinks.write_table(bad.withColumn("reason", F.lit(payloads.MALFORMED_JSON)), folder)
    return spark.read.schema("path STRING, line_no INT, line STRING, reason STRING").parquet(folder) \
        .select("path", "line_no", "line")


def newest_version_rows(df: DataFrame) -> DataFrame:
    """Keep the rows of each path's newest version (merge on read).

    Same semi-join as :func:`landing.latest_versions`: the newest time per path
    comes from the small columns, so the rows themselves are not shuffled
    while the lookup fits a broadcast.
    """
    return L.newest_per_path(df)


LINE_SCHEMA = "path STRING, modification_time TIMESTAMP, line_no INT, line STRING, writer STRING, batch_id BIGINT"
FILE_DOC_SCHEMA = ("path STRING, modification_time TIMESTAMP, line_no INT, _key STRING, processor STRING, "
                   "date_processed STRING, document STRING, writer STRING, batch_id BIGINT")


def _run_file_stream(spark, root, name, handle, folder=None) -> str:
    session.prepare(spark)
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    folder = folder or session.run_folder(spark, name)
    stream = L.json_files(L.file_stream(spark, root))
    q = (stream.writeStream.queryName(f"{name}_{folder.rsplit('-', 1)[-1]}")
         .foreachBatch(lambda df, bid: handle(df, bid, folder))
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return folder


def landing_json_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Newly arrived JSON-lines files as a stream of raw lines with their file of origin.

    With the ``folder`` of an earlier run, files that it has read are not read again.
    """
    def handle(batch, batch_id, folder):
        cached = batch.persist()
        try:
            rows = L.lines(L.latest_versions(cached))
            sinks.write_batch_partition(rows, f"{folder}/lines", "lines", batch_id)
        finally:
            cached.unpersist()

    folder = _run_file_stream(spark, root, "landing-lines", handle, folder)
    rows = spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/lines")
    return newest_version_rows(rows).select("path", "modification_time", "line_no", "line")


def _ingest_files(spark: SparkSession, root: str, clock: str, collection: str, folder: str | None = None) -> DataFrame:
    """Run the file ingestion stream to completion; returns what the collection holds of these files."""
    session.prepare(spark)
    folder = folder or session.run_folder(spark, "landing-ingest")
    writer = sinks.writer_id(root.rstrip("/"), folder)
    target = sinks.Target(spark, "telemetry", collection, f"{folder}/collection", FILE_DOC_SCHEMA)
    repeats = target.has_earlier_runs(writer)

    def handle(batch, batch_id, folder):
        session.prepare(batch.sparkSession)
        cached = batch.persist()
        rows = None
        try:
            # Parsed once and kept: the collection, quarantine and snapshot all read it.
            rows = _line_objects(L.lines(L.latest_versions(cached))).persist()
            key = D.position_key("path", "line_no")
            docs = rows.filter(F.col("doc").isNotNull()).select(
                "path", "modification_time", "line_no", key.alias("_key"),
                F.lit(D.PROCESSOR_LABEL).alias("processor"), D.processed_at(clock).alias("date_processed"),
                D.stamp(F.col("doc"), key, clock).alias("document"))
            if repeats:
                docs = target.absent(docs, ["path", "modification_time", "line_no"], writer)
            target.write_batch(docs, writer, batch_id)
            bad = rows.filter(F.col("doc").isNull()).select(
                "path", "modification_time", "line_no", "line", F.lit(payloads.MALFORMED_JSON).alias("reason"))
            sinks.write_batch_partition(bad, f"{folder}/quarantine", "files", batch_id)
            sinks.overwrite_snapshot(rows.select("path", "line_no", "line"), f"{folder}/snapshot")
        finally:
            if rows is not None:
                rows.unpersist()
            cached.unpersist()

    _run_file_stream(spark, root, "landing-ingest", handle, folder)
    return target.of_source(writer)


def landing_files_ingest(spark: SparkSession, root: str, clock: str = RUN_CLOCK,
                         collection: str = "file_docs", folder: str | None = None) -> DataFrame:
    """Store one stamped document per valid line of newly arrived files in a collection.

    With the ``folder`` of an earlier run, files that it has stored are not stored again.
    """
    docs = _ingest_files(spark, root, clock, collection, folder)
    return newest_version_rows(docs).select("path", "line_no", "_key", "processor", "date_processed", "document")


COMPACT_SCHEMA = ("path STRING, modification_time TIMESTAMP, line_no INT, _key STRING, processor STRING, "
                  "date_processed STRING, document STRING")


def compact_file_collection(docs: DataFrame, target: str) -> DataFrame:
    """Rewrite the rows of a merge-on-read file collection as one row per (path, line_no).

    Every re-listing of a blob adds its lines again under the same keys, so
    reads keep each path's newest version.  Compaction does that once and
    writes the result to ``target`` (a new folder, never the collection
    itself), after which reads need no newest-version step.
    """
    newest = newest_version_rows(docs).drop("writer", "batch_id")
    sinks.write_table(newest.repartition("path"), target)
    return docs.sparkSession.read.schema(COMPACT_SCHEMA).parquet(target)


def collection_compaction(spark: SparkSession, root: str, clock: str = RUN_CLOCK,
                          collection: str = "file_docs") -> DataFrame:
    """Ingest newly arrived files, then compact the collection to one copy per line."""
    docs = _ingest_files(spark, root, clock, collection)
    out = compact_file_collection(docs, f"{session.run_folder(spark, 'compacted')}/rows")
    return out.select("path", "line_no", "modification_time", "_key", "processor", "date_processed", "document")

"""Log files read from a folder where files keep growing and arriving.

A file stream reads each path once, so it would miss what is appended later.  Here every run lists the folder, leaves out the
listings it has processed before and reads only the other files.  Files only ever grow: a later listing's lines extend the
earlier one's, whose last line may have been half-written.
"""

from __future__ import annotations

import re
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import documents as D
from ..functions import payloads
from ..sources import landing as L
from ..streaming import sinks
from .common import RUN_CLOCK
from .landing import _line_objects

#: Files read as one batch; their names pass through the driver, as in any listing.
MAX_FILES = 10_000

FILES_SCHEMA = "path STRING, modification_time TIMESTAMP, length BIGINT, run INT, writer STRING, batch_id BIGINT"
LINES_SCHEMA = "path STRING, line_no INT, first_run INT, _key STRING, document STRING, writer STRING, batch_id BIGINT"
BAD_SCHEMA = "path STRING, modification_time TIMESTAMP, line_no INT, line STRING, reason STRING, writer STRING, batch_id BIGINT"


class LandingFolder:
    """The log files below ``files``, and a run folder ``work`` that remembers what was processed between runs."""

    def __init__(self, spark: SparkSession, files: str, work: str, collection: str = "log_lines"):
        session.prepare(spark)
        self.spark, self.files, self.work = spark, files.rstrip("/"), work.rstrip("/")
        self.writer = sinks.writer_id(self.files, self.work)
        self.target = sinks.Target(spark, "telemetry", collection, f"{self.work}/collection", LINES_SCHEMA)
        for path, schema in ((f"{self.work}/files", FILES_SCHEMA), (f"{self.work}/quarantine", BAD_SCHEMA), (self.target.location, LINES_SCHEMA)):
            sinks.ensure_folder(spark, path, schema)

    def processed(self) -> DataFrame:
        return sinks.read_back(self.spark, f"{self.work}/files", FILES_SCHEMA)

    def _read(self, where) -> DataFrame:
        """Files as path (as Spark names it), modification_time, length and content; the latter is read only if used."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{L.JSON_SUFFIX}").load(where)
        return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")

    def ingest(self, clock: str = RUN_CLOCK, max_files: int = MAX_FILES) -> int:
        """Store every new line of new and grown files once, as one stamped document; returns the number of files read.  Empty files count for nothing.

        The folder is listed once, whatever the number of batches; what arrives meanwhile is left to the next run.  Lines that
        aren't one JSON object go to quarantine.  A batch is remembered after all of it is written, so one that
        failed is read again and replaces what it had written.
        """
        run, batch = self.processed().agg(F.coalesce(F.max("run"), F.lit(0)) + 1, F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).first()
        known = self.processed().select("path", "modification_time", "length")
        session.workspace(self.spark)
        new = self._read(self.files).drop("content").join(known, ["path", "modification_time", "length"], "left_anti")
        names, total = new.orderBy("modification_time", "path").checkpoint().toLocalIterator(), 0
        while some := list(islice(names, max_files)):
            self._store([re.sub(r"([\\*?\[\]{}])", r"\\\1", r.path) for r in some], run, batch, clock)  # names, not patterns
            listed = self.spark.createDataFrame(some, "path string, modification_time timestamp, length bigint")
            sinks.write_batch_partition(listed.withColumn("run", F.lit(run)), f"{self.work}/files", self.writer, batch)
            total, batch = total + len(some), batch + 1
        return total

    def _store(self, paths: list[str], run: int, batch: int, clock: str) -> None:
        rows = _line_objects(L.lines(self._read(paths))).persist()
        try:
            ours = (F.col("writer") == self.writer) & (F.col("batch_id") == batch)
            stored = self.target.of_source(self.writer).filter(~ours).select("path", "line_no")
            payload = D.set_fields(D.without_fields(F.col("doc"), ("_key",)), {"processor": F.lit(D.PROCESSOR_LABEL), "date_processed": D.processed_at(clock)})
            docs = rows.filter(F.col("doc").isNotNull()).select(
                "path", "line_no", F.lit(run).alias("first_run"), D.position_key("path", "line_no").alias("_key"), D.to_json_text(payload).alias("document"))
            self.target.write_batch(docs.join(stored, ["path", "line_no"], "left_anti"), self.writer, batch)
            bad = rows.filter(F.col("doc").isNull()).select("path", "modification_time", "line_no", "line", F.lit(payloads.MALFORMED_JSON).alias("reason"))
            sinks.write_batch_partition(bad, f"{self.work}/quarantine", self.writer, batch)
        finally:
            rows.unpersist()

    def _relative(self, df: DataFrame) -> DataFrame:
        """Paths below the folder, instead of whole ones."""
        below = "/" + self.files.split(":", 1)[-1].strip("/") + "/"
        return df.withColumn("path", F.substring("path", F.instr("path", below) + len(below), F.length("path")))

    def lines(self) -> DataFrame:
        """Every stored line: path, line_no, the run that first stored it, its key and document."""
        return self._relative(self.target.of_source(self.writer)).drop("writer", "batch_id")

    def bad_lines(self) -> DataFrame:
        """The bad lines of each file as last read; a half-written line is gone once it was completed."""
        newest = self.processed().groupBy("path").agg(F.max("modification_time").alias("modification_time"))
        bad = sinks.read_back(self.spark, f"{self.work}/quarantine", BAD_SCHEMA)
        return self._relative(bad.join(newest, ["path", "modification_time"], "left_semi")).select("path", "line_no", "line", "reason")

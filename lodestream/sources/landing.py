"""Newly arrived JSON-lines files: versions of append blobs and their lines.

An append blob is listed again each time it grows; every listing is a version
whose lines extend the previous one's.  Lines are split at LF with one CR before
the LF and a byte-order mark at the start of the file removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from .tables import read_table, stream_table, table_path

FILE_SCHEMA = StructType([
    StructField("path", StringType()), StructField("modification_time", TimestampType()),
    StructField("length", LongType()), StructField("content", BinaryType()),
])

JSON_SUFFIX = ".json"
# Newest-listing lookups up to this many paths are broadcast (about 200 bytes a row).
MAX_BROADCAST_PATHS = 200_000
BOM = "\ufeff"


def files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "landing_files"), FILE_SCHEMA)


def file_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(root, "landing_files"), FILE_SCHEMA, max_files_per_trigger)


def json_files(df: DataFrame) -> DataFrame:
    """Only files named ``*.json`` (partial ``.json.tmp`` copies and others are ignored)."""
    return df.filter(F.col("path").endswith(JSON_SUFFIX))


def text_of(content: str = "content") -> Column:
    """File content as text with a leading byte-order mark removed."""
    t = F.col(content).cast("string")
    return F.when(t.startswith(BOM), F.substring(t, F.lit(2), F.length(t))).otherwise(t)


def pieces(content: str = "content") -> Column:
    """Content split at LF with one CR before it (the last piece is what follows the last LF)."""
    return F.split(text_of(content), "\r?\n", -1)


def complete_line_count(content: str = "content") -> Column:
    """Non-empty lines that end with LF; a trailing half-written line is not counted."""
    p = pieces(content)
    complete = F.slice(p, 1, F.greatest(F.size(p) - 1, F.lit(0)))
    return F.size(F.filter(complete, lambda x: x != F.lit(""))).cast("bigint")


def newest_per_path(df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose modification_time is the newest of their path.

    The newest time per path is found on the small columns alone; the rows
    are then semi-joined to it.  Up to ``MAX_BROADCAST_PATHS`` paths the small
    side is broadcast and no row crosses a shuffle; beyond that the join
    shuffles each row once.
    """
    newest = df.groupBy("path").agg(F.max("modification_time").alias("modification_time"))
    n = newest.limit(MAX_BROADCAST_PATHS + 1).count()
    if n <= MAX_BROADCAST_PATHS:
        newest = F.broadcast(newest)
    return df.join(newest, ["path", "modification_time"], "left_semi")


def latest_versions(df: DataFrame) -> DataFrame:
    """The newest listing of each path (greatest modification_time).

    A (path, modification_time) pair names one listing, so this keeps exactly
    one row per path, and file contents cross no shuffle while the lookup is
    broadcast (see :func:`newest_per_path`).
    """
    return newest_per_path(df).select("path", "modification_time", "length", "content")


def lines(df: DataFrame) -> DataFrame:
    """One row per non-empty line: path, modification_time, 1-based physical line_no, line."""
    exploded = df.select("path", "modification_time", F.posexplode(pieces()).alias("pos", "raw"))
    return (exploded.select("path", "modification_time", (F.col("pos") + 1).cast("int").alias("line_no"),
                            F.col("raw").alias("line"))
                    .filter(F.col("line") != F.lit("")))

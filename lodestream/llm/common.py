"""Reading corpus tables, identifying rows, and keeping results that several steps read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that several steps read: a reliable checkpoint in the shared folder."""
    session.workspace(df.sparkSession)
    return df.checkpoint()


def text_digest(text: Column) -> Column:
    """Tells apart rows whose doc_id is null or repeated."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the test fold; a null doc_id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


#: Documents to drop that may be sent to every task; more are joined by a shuffle.
SENT = 200_000


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as a struct ``r``, beside the two columns that identify its document."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("r"))
    return rows.select("r", _name(F.col("r.doc_id")).alias("k"), text_digest(F.col("r.text")).alias("d"))


def _name(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("string"), F.lit(""))


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents that ``chosen`` (doc_id, digest) names, with all their own columns.

    Rows that agree in doc_id and text are one document and leave one row.
    """
    chosen = chosen.select(_name(F.col("doc_id")).alias("k"), F.col("digest").alias("d"))
    kept = _keyed(docs).join(chosen, ["k", "d"], "left_semi")
    return kept.groupBy("k", "d").agg(F.first("r").alias("r")).select("r.*")


def drop_rows(docs: DataFrame, named: DataFrame) -> DataFrame:
    """The documents that ``named`` (doc_id, digest) doesn't name, with all their own columns."""
    named = saved(named.select(_name(F.col("doc_id")).alias("k"), F.col("digest").alias("d")).distinct())
    few = named.limit(SENT + 1).count() <= SENT
    return _keyed(docs).join(F.broadcast(named) if few else named, ["k", "d"], "left_anti").select("r.*")


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` rows reach in column ``n``, a positive count; 1 if all rows may."""
    digits = counts.groupBy(F.length(F.bin("n")).alias("digits")).agg(F.count(F.lit(1)).alias("rows"))
    for digits, rows in sorted(map(tuple, digits.collect()), reverse=True):
        most -= rows
        if most < 0:
            return 1 << digits
    return 1

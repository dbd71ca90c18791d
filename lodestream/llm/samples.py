"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled(docs: DataFrame, labels: DataFrame, column: str, held_out, most: int) -> DataFrame:
    """(text, label) of at most ``most`` labelled documents, chosen by a hash of doc_id.

    ``held_out`` gives, for a doc_id column, the rows never to learn from.  Null ids and labels are left out, and a
    null text counts as empty.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(column).cast("int").alias("label")).dropna()
    known = known.filter(~held_out(F.col("id"))).dropDuplicates(["id"])
    few = known.orderBy(F.xxhash64("id"), "id").limit(most)
    rows = docs.select(F.col("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.join(F.broadcast(few), F.col("doc") == F.col("id")).select("text", "label")


"""A search index kept as a Parquet table of (doc_id, source) rows.

Appends add new files; each appended row gets an id derived from its source
position, so an appended batch that is retried writes the same ids and the
same rows again instead of new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "doc_id STRING, source STRING, writer STRING, batch_id BIGINT"


def id_from(*parts) -> F.Column:
    """A 20-character document id from the '|'-joined parts (base64 of SHA-256)."""
    digest = F.unhex(F.sha2(F.concat_ws("|", *[F.col(p).cast("string") for p in parts]), 256))
    text = F.base64(digest)
    return F.substring(F.translate(text, "+/=", "-_"), 1, 20)


def source_document(**fields) -> F.Column:
    """The stored _source JSON of a hit built from named columns."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"})


def append(rows: DataFrame, folder: str, writer: str, batch_id: int) -> None:
    """Append (doc_id, source) rows as this writer's batch; rewriting the batch replaces it."""
    out = rows.select("doc_id", "source").withColumn("writer", F.lit(writer)) \
        .withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("writer", "batch_id").parquet(folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(folder).select("doc_id", "source")

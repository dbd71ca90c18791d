"""A live search index as a batch source, in the shape of an index export.

The index connector for Spark reads an index as typed rows, with the hit's id
among the metadata.  :func:`read_index` turns those rows into the export's
shape (index_name, doc_id, version, source JSON), so the search jobs run
unchanged on a live index.  The connector is a separate package; these
functions only build its options and reshape its rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_FORMAT = "org.elasticsearch.spark.sql"
MATCH_ALL_QUERY = {"query": {"match_all": {}}}
SECRET_KEYS = ("es.net.http.auth.pass", "es.net.http.auth.user")


def connection_options(nodes: str, port: int = 9200, user: str | None = None, password: str | None = None,
                       wan_only: bool = True, ssl: bool = False) -> dict:
    """Options naming the search cluster and its credentials."""
    if not nodes:
        raise ValueError("a search index needs its node addresses")
    opts = {"es.nodes": nodes, "es.port": str(int(port)), "es.nodes.wan.only": str(wan_only).lower(),
            "es.net.ssl": str(ssl).lower()}
    if user is not None:
        opts["es.net.http.auth.user"] = user
        opts["es.net.http.auth.pass"] = password or ""
    return opts


def index_read_options(connection: dict, index: str, query=None) -> dict:
    """Reader options for ``index`` with a query; ``None`` means match_all.

    The query is handed to the search service as written, so it filters
    before any row reaches Spark.
    """
    if not index:
        raise ValueError("an index read needs the index name")
    q = MATCH_ALL_QUERY if query is None or query == "match_all" else query
    return dict(connection, **{
        "es.resource": index,
        "es.query": q if isinstance(q, str) else json.dumps(q, sort_keys=True),
        "es.read.metadata": "true",
        "es.read.metadata.field": "_metadata",
        "es.read.metadata.version": "true",
    })


def redacted(options: dict) -> dict:
    return {k: ("***" if k in SECRET_KEYS else v) for k, v in options.items()}


def hits_from_rows(df: DataFrame, index: str) -> DataFrame:
    """Connector rows as export rows: the id and version from the metadata, the rest as source JSON."""
    fields = [c for c in df.columns if c != "_metadata"]
    source = F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields]), {"ignoreNullFields": "false"})
    return df.select(
        F.lit(index).alias("index_name"),
        F.col("_metadata").getItem("_id").alias("doc_id"),
        F.col("_metadata").getItem("_version").cast("bigint").alias("version"),
        source.alias("source"),
    )


def read_index(spark: SparkSession, options: dict) -> DataFrame:
    """The whole index as export rows (index_name, doc_id, version, source)."""
    df = spark.read.format(INDEX_FORMAT).options(**options).load()
    return hits_from_rows(df, options["es.resource"])

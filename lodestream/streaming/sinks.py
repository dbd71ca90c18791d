"""Targets of the ingestion jobs: collections, quarantine, snapshots and indexes.

A collection is a Parquet table partitioned by ``writer`` (one per stream
checkpoint) and ``batch_id``.  Writing a micro-batch replaces exactly its own
partition (dynamic partition overwrite), so a batch replayed after a failure,
or written twice, leaves one copy of each document.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def catalog_name(name: str) -> str:
    """A target name as a catalog identifier (letters, digits and underscores)."""
    return re.sub(r"[^0-9A-Za-z_]", "_", name)


def broadcast_checked(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The count runs on the (small) input first; a larger input is left to a
    shuffle join so the broadcast never grows with the data.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def write_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_batch_partition(df: DataFrame, path: str, writer: str, batch_id: int) -> None:
    """Replace this writer's partition for ``batch_id`` with ``df`` (idempotent)."""
    out = df.withColumn("writer", F.lit(writer)).withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("writer", "batch_id").parquet(path))


def ensure_folder(spark: SparkSession, path: str, schema_ddl: str) -> None:
    """Make a batch table readable before its first batch; an existing one keeps all its rows."""
    nothing = spark.createDataFrame([], schema_ddl)
    nothing.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{catalog_name(database)}`")


def ensure_collection(spark: SparkSession, database: str, collection: str, location: str,
                      schema_ddl: str, partitioned_by=("writer", "batch_id")) -> str:
    """Create the database, then the collection table, each only when missing.

    An existing table and its files are left untouched.  Returns the table name.
    """
    ensure_database(spark, catalog_name(database))
    name = f"`{catalog_name(database)}`.`{catalog_name(collection)}`"
    parts = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet{parts} "
              f"LOCATION '{location}'")
    return name


def location_of(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's files."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter(F.col("col_name") == "Location").first()["data_type"]


def writer_id(source: str, run: str) -> str:
    """The id under which one run over ``source`` writes; runs over the same source share its beginning."""
    return "-".join(hashlib.sha256(part.encode()).hexdigest()[:16] for part in (source, run))


class Target:
    """A named collection or index table that many runs write to, each under its own writer id.

    The table is created when missing; an existing one keeps its location, its rows and its columns.  A new run over a
    source that an earlier run has read adds only what that one hasn't stored (:meth:`absent`).
    """

    def __init__(self, spark: SparkSession, database: str, name: str, location: str, schema_ddl: str):
        self.spark, self.schema = spark, schema_ddl
        self.name = ensure_collection(spark, database, name, location, schema_ddl)
        self.location = location_of(spark, self.name)

    def write_batch(self, df: DataFrame, writer: str, batch_id: int) -> None:
        """Replace this writer's batch, and make its partition known to the table."""
        write_batch_partition(df, self.location, writer, batch_id)
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (writer='{writer}', batch_id={int(batch_id)}) "
                       f"LOCATION '{self.location}/writer={writer}/batch_id={int(batch_id)}'")
        self.spark.catalog.refreshTable(self.name)

    def of_source(self, writer: str) -> DataFrame:
        """All rows that this run and earlier ones over the same source have stored."""
        return read_back(self.spark, self.location, self.schema).filter(F.col("writer").startswith(writer.split("-")[0] + "-"))

    def has_earlier_runs(self, writer: str) -> bool:
        """Whether another run over the same source has written here; the catalog knows, so no file is read."""
        known = self.spark.sql(f"SHOW PARTITIONS {self.name}").filter(
            F.col("partition").startswith(f"writer={writer.split('-')[0]}-") & ~F.col("partition").startswith(f"writer={writer}/"))
        return not known.isEmpty()

    def absent(self, rows: DataFrame, key: list[str], writer: str, within: str | None = None) -> DataFrame:
        """The rows whose ``key`` no earlier run over the same source has stored.

        With ``within``, a number that rises with time, only stored rows in the range of the new ones are read.
        """
        stored = self.of_source(writer).filter(F.col("writer") != writer)
        if within:
            low, high = rows.agg(F.min(within), F.max(within)).first()
            stored = stored.filter(F.col(within).between(low, high))
        return rows.join(stored.select(*key).distinct(), key, "left_anti")


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a target with an explicit schema (a target that only saw empty batches has none to infer)."""
    return spark.read.schema(schema).parquet(path)


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with this batch's rows, as JSON lines.

    Each task writes its own part file; nothing is gathered on the driver.
    An empty batch leaves an empty snapshot.
    """
    df.write.mode("overwrite").json(path)

"""Reading the landed tables, in batch or as a file stream, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    """Fail when a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what} does not match its declared schema: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of a Parquet table; with ``schema``, validated and projected to it."""
    df = spark.read.parquet(path)
    if schema is None:
        return df
    check_schema(df.schema, schema, path)
    return df.select(*[f.name for f in schema.fields])


def stream_table(spark: SparkSession, path: str, schema: StructType,
                 max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Read a Parquet table as a file stream with a declared schema.

    The schema is checked against the files' own footer before the stream
    starts.  A single-file table is streamed through its folder with a file
    name filter, because a file stream needs a directory to watch.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    local = path.replace("file:", "", 1)
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)

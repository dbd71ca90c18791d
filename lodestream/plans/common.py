"""Shared inputs of the jobs: messages of given hubs, parsed, at distinct positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import payloads
from ..operators import messages as M
from ..operators import records as R
from ..sources import hub

# Processing clock of the scheduled runs, rendered into date_processed.
RUN_CLOCK = "2026-04-01 00:00:00"


def hub_messages(spark: SparkSession, root: str, hubs=None, columns=None) -> DataFrame:
    """Landed messages of ``hubs`` (all when None), projected to ``columns``."""
    session.prepare(spark)
    df = hub.messages(spark, root)
    if hubs is not None:
        df = df.filter(F.col("hub").isin(*hubs))
    if columns is not None:
        df = df.select(*columns)
    return df


def object_documents(spark: SparkSession, root: str, hubs, keep=("enqueued_time",)) -> DataFrame:
    """Good object messages of ``hubs``: position, ``keep`` columns and ``doc``.

    Not yet deduplicated: callers extract what they need from ``doc`` and then
    call :func:`hub.distinct_positions`, so only small columns are shuffled.
    """
    df = hub_messages(spark, root, hubs, hub.POSITION + list(keep) + ["body"])
    return M.good_documents(df, payloads.OBJECT).select(*hub.POSITION, *keep, "doc")


def wad_records(spark: SparkSession, root: str, names, keep=("enqueued_time",)) -> DataFrame:
    """Records of good Windows diagnostic messages, typed, one row per record."""
    docs = object_documents(spark, root, ["wad"], keep)
    recs = R.with_record_columns(R.explode_records(docs), names)
    return hub.distinct_positions(recs, ["record_pos"])


def array_documents(spark: SparkSession, root: str, hubs=("nw",), keep=("enqueued_time",)) -> DataFrame:
    """Elements of good array messages: position, element_pos, ``element``."""
    df = hub_messages(spark, root, list(hubs), hub.POSITION + list(keep) + ["body"])
    good = M.good_documents(df, payloads.ARRAY).select(*hub.POSITION, *keep, "doc")
    return M.array_elements(good).withColumn("element_pos", F.col("element_pos").cast("int"))

"""Windows diagnostic records: listing and reports per host, level, provider and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import documents as D
from ..operators import mapping as MP
from ..operators import records as R
from ..sources import hub
from .common import RUN_CLOCK, object_documents, wad_records


def diagnostic_records(spark: SparkSession, root: str, clock: str = RUN_CLOCK,
                       mapping_index: str = "wad-typed") -> DataFrame:
    """Every diagnostic record with host, severity and its document's provenance.

    Record fields are typed by the declared index mapping (keyword, integer,
    date), read from the mapping table.  The document key is derived from
    the stream position, so the records of a message carry the same key on
    every run.
    """
    names = ["record_time", "category", "level", "role_instance", "event_id", "prop_level"]
    fields = MP.declared(spark, root, mapping_index)
    docs = object_documents(spark, root, ["wad"], keep=())
    typed = MP.typed_records(R.explode_records(docs), fields, MP.wad_record_columns(names))
    recs = hub.distinct_positions(typed, ["record_pos"])
    return recs.select(
        "partition", "sequence_number", "record_pos",
        D.position_key("hub", "partition", "sequence_number", F.lit(0)).alias("_key"),
        F.lit(D.PROCESSOR_LABEL).alias("processor"),
        D.processed_at(clock).alias("date_processed"),
        *names,
    )


def diagnostic_levels_by_instance_hour(spark: SparkSession, root: str) -> DataFrame:
    """Record counts per host, UTC hour and level."""
    recs = wad_records(spark, root, ["record_time", "level", "role_instance"], keep=())
    return (recs.filter(F.col("record_time").isNotNull() & F.col("level").isNotNull()
                        & F.col("role_instance").isNotNull())
                .groupBy("role_instance", F.date_trunc("hour", "record_time").alias("hour"), "level")
                .agg(F.count(F.lit(1)).alias("records")))


def _error_records(spark, root, names):
    recs = wad_records(spark, root, ["prop_level", "role_instance"] + names, keep=())
    return recs.filter(R.is_error() & F.col("role_instance").isNotNull())


def top_error_instances(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The hosts with most error and critical records, ranked."""
    counts = _error_records(spark, root, []).groupBy("role_instance").agg(
        F.count(F.lit(1)).alias("error_records"))
    best = counts.orderBy(F.desc("error_records"), F.asc("role_instance")).limit(top)
    w = Window.orderBy(F.desc("error_records"), F.asc("role_instance"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "role_instance", "error_records")


def error_spike_detection(spark: SparkSession, root: str, sigmas: float = 3.0,
                          min_hours: int = 3) -> DataFrame:
    """Hours where a host logged far more errors than its own usual hourly count."""
    errs = _error_records(spark, root, ["record_time"]).filter(F.col("record_time").isNotNull())
    hourly = errs.groupBy("role_instance", F.date_trunc("hour", "record_time").alias("hour")) \
                 .agg(F.count(F.lit(1)).alias("errors"))
    stats = hourly.groupBy("role_instance").agg(
        F.avg("errors").alias("mean"), F.stddev_pop("errors").alias("stddev"),
        F.count(F.lit(1)).alias("hours"))
    return (hourly.join(stats.filter(F.col("hours") >= min_hours), "role_instance")
                  .filter(F.col("errors") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
                  .select("role_instance", "hour", "errors",
                          F.col("mean").cast("double"), F.col("stddev").cast("double")))


def provider_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """Record counts, hosts and time span per provider, event id and channel."""
    recs = wad_records(spark, root, ["provider_name", "event_id", "channel", "role_instance",
                                     "record_time"], keep=())
    return recs.groupBy("provider_name", "event_id", "channel").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("role_instance").alias("instances"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )


def late_record_report(spark: SparkSession, root: str, threshold_seconds: int = 3600) -> DataFrame:
    """Records that reached the stream more than an hour after they happened."""
    recs = wad_records(spark, root, ["record_time"], keep=("enqueued_time",))
    lag = (F.unix_micros("enqueued_time") - F.unix_micros("record_time")) / F.lit(1_000_000.0)
    return (recs.filter(F.col("record_time").isNotNull())
                .withColumn("lag_seconds", lag.cast("double"))
                .filter(F.col("lag_seconds") > threshold_seconds)
                .select("partition", "sequence_number", "record_pos", "record_time", "enqueued_time",
                        "lag_seconds"))

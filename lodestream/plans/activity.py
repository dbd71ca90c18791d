"""Activity-log reports: outcomes per operation, operation durations, caller summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import values as V
from ..sources import hub
from .common import object_documents

POS = hub.POSITION


def _activity(spark: SparkSession, root: str, fields: dict, keep=()) -> DataFrame:
    docs = object_documents(spark, root, ["aclog"], keep=keep)
    d = F.col("doc")
    exprs = {
        "operation": F.upper(V.as_string(V.field(d, "$.operationName"))),
        "result_type": V.as_string(V.field(d, "$.resultType")),
        "caller_ip": V.as_string(V.field(d, "$.callerIpAddress")),
        "correlation_id": V.as_string(V.field(d, "$.correlationId")),
        "time": V.as_iso_time(V.field(d, "$.time")),
        "upn": F.lower(V.as_string(V.field(d, "$.identity.claims.upn"))),
    }
    return hub.distinct_positions(docs.select(*POS, *keep, *[exprs[f].alias(f) for f in fields]))


def activity_outcomes_by_operation(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct callers per operation (any letter case) and result."""
    rows = _activity(spark, root, ["operation", "result_type", "caller_ip"])
    return (rows.filter(F.col("operation").isNotNull() & F.col("result_type").isNotNull())
                .groupBy("operation", "result_type")
                .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("caller_ip").alias("callers")))


def activity_operation_durations(spark: SparkSession, root: str) -> DataFrame:
    """Pair each operation's start with its final outcome and measure the time between.

    One aggregation per correlation id: the earliest Start time and, by
    ``max_by`` over (time, enqueue position), the latest Success or Failure.
    """
    rows = _activity(spark, root, ["correlation_id", "result_type", "time", "operation"],
                     keep=("enqueued_time",))
    rows = rows.filter(F.col("correlation_id").isNotNull() & F.col("result_type").isNotNull()
                       & F.col("time").isNotNull())
    is_end = F.col("result_type").isin("Success", "Failure")
    end_order = F.struct("time", "enqueued_time", "partition", "sequence_number")
    end = F.max_by(F.struct("time", "result_type", "operation"), F.when(is_end, end_order))
    agg = rows.groupBy("correlation_id").agg(
        F.min(F.when(F.col("result_type") == "Start", F.col("time"))).alias("start_time"),
        end.alias("e"), F.count_if(is_end).alias("ends"))
    out = agg.filter(F.col("start_time").isNotNull() & (F.col("ends") > 0))
    seconds = ((F.unix_micros("e.time") - F.unix_micros("start_time")) / F.lit(1_000_000.0)).cast("double")
    return out.select("correlation_id", F.col("e.operation").alias("operation"),
                      F.col("e.result_type").alias("outcome"), "start_time",
                      F.col("e.time").alias("end_time"), seconds.alias("seconds"))


def activity_caller_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct operations, failures and identities per calling address."""
    rows = _activity(spark, root, ["caller_ip", "operation", "result_type", "upn"])
    return (rows.filter(F.col("caller_ip").isNotNull())
                .groupBy(F.col("caller_ip"))
                .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("operation").alias("operations"),
                     F.count_if(F.col("result_type") == "Failure").alias("failures"),
                     F.countDistinct("upn").alias("identities")))


def syslog_severity_by_host_day(spark: SparkSession, root: str) -> DataFrame:
    """Linux syslog messages per host, UTC day and severity.

    Host and severity are the exact strings of ``properties.Host`` and
    ``properties.Severity``; the day comes from the top-level ISO-8601 time.
    Messages missing any of the three are left out.  The extracted columns are
    deduplicated by position, then counted with a partial (map-side) aggregate.
    """
    docs = object_documents(spark, root, ["lad"], keep=())
    d = F.col("doc")
    rows = hub.distinct_positions(docs.select(
        *POS,
        V.as_string(V.field(d, "$.properties.Host")).alias("host"),
        F.to_date(V.as_iso_time(V.field(d, "$.time"))).alias("day"),
        V.as_string(V.field(d, "$.properties.Severity")).alias("severity")))
    return (rows.filter(F.col("host").isNotNull() & F.col("day").isNotNull() & F.col("severity").isNotNull())
                .groupBy("host", "day", "severity")
                .agg(F.count(F.lit(1)).alias("messages")))

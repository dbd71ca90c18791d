"""Errors across feeds: one typed event log, incidents of a host, and errors around changes.

No step here depends on how many rows a single host has.  Errors are first added up per host and stretch of time, so what is
then put in order for one host grows with the time span, not with its errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions import payloads
from ..functions import values as V
from ..operators import records as R
from ..sources import hub
from ..streaming import sinks
from .common import hub_messages, object_documents

#: An error more than this long after the host's one before starts a new incident.
GAP_SECONDS = 30 * 60
#: Errors this long before and after a change are counted.
AROUND_SECONDS = 60 * 60
SEVERE = ("emerg", "alert", "crit", "err")


def last_segment(value: Column) -> Column:
    """What follows the last slash of a JSON string."""
    return F.element_at(F.split(V.as_string(value), "/"), -1)


def _text(path: str, doc: str = "item") -> Column:
    return V.as_string(V.field(doc, path))


EVENT_COLUMNS = ["hub", "partition", "sequence_number", "item_pos", "event_time", "resource", "level", "name", "message"]


def unified_event_log(spark: SparkSession, root: str) -> DataFrame:
    """All feeds' messages as one typed event table, with bad messages beside it, in one pass over the stream.

    Objects, the records of Windows diagnostics and the elements of flow logs each give one row.  The table is written below
    the shared folder, bad messages in a partition of their own with position, reason and body.
    """
    session.prepare(spark)
    rows = hub_messages(spark, root, ["aclog", "lad", "wad", "nw"], [*hub.POSITION, "body"])
    of = lambda name: F.col("hub") == name
    rows = payloads.with_classification(rows, shape=F.when(of("nw"), payloads.ARRAY).otherwise(payloads.OBJECT))
    items = F.when(of("nw"), F.col("doc").try_cast("array<variant>")).when(of("wad"), R.record_list("doc")).otherwise(F.array("doc"))
    bad = F.col("reason").isNotNull()
    rows = rows.select(*hub.POSITION, "reason", F.when(bad, F.col("body")).alias("body"),
                       F.posexplode(F.when(bad, F.array(F.lit(None).cast("variant"))).otherwise(items)).alias("item_pos", "item"))
    events = rows.select(
        *hub.POSITION, "item_pos", V.as_time(V.field("item", "$.time")).alias("event_time"),
        F.upper(F.when(of("wad"), _text("$.properties.RoleInstance")).otherwise(last_segment(V.field("item", "$.resourceId")))).alias("resource"),
        _text("$.level").alias("level"),
        F.when(of("lad"), _text("$.properties.Ident")).when(of("wad"), _text("$.properties.ProviderName"))
        .otherwise(_text("$.operationName")).alias("name"),
        F.when(of("lad"), _text("$.properties.Msg")).when(of("wad"), _text("$.properties.Description")).alias("message"),
        "reason", "body", F.when(F.col("reason").isNotNull(), "bad").when(payloads.is_object_value("item"), "event").alias("kind"))
    folder = session.run_folder(spark, "event-log")
    sinks.write_table(events.filter("kind is not null").distinct(), folder, ["kind", "hub"])
    kinds = dict(events.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in [*EVENT_COLUMNS, "reason", "body", "kind"])
    return sinks.read_back(spark, folder, schema).filter(F.col("kind") == "event").select(*EVENT_COLUMNS)


def _errors(spark: SparkSession, root: str, hubs: list[str]) -> DataFrame:
    """(hub, host, at) of every error of the given feeds."""
    def record(item: Column) -> Column:
        level = V.as_int(V.field(item, "$.properties.Level"))
        return F.struct(level.isin(*R.ERROR_LEVELS).alias("error"), V.as_string(V.field(item, "$.properties.RoleInstance")).alias("host"),
                        V.as_time(V.field(item, "$.time")).alias("at"))

    def message(error: Column, host: Column) -> Column:
        return F.array(F.struct(error.alias("error"), host.alias("host"), V.as_time(V.field("doc", "$.time")).alias("at")))

    docs = object_documents(spark, root, hubs, keep=())
    found = (F.when(F.col("hub") == "wad", F.transform(R.record_list("doc"), record))
             .when(F.col("hub") == "lad", message(_text("$.properties.Severity", "doc").isin(*SEVERE), _text("$.properties.Host", "doc")))
             .otherwise(message(_text("$.resultType", "doc") == "Failure", last_segment(V.field("doc", "$.resourceId")))))
    rows = docs.select(*hub.POSITION, F.posexplode(found).alias("item_pos", "e")).select(*hub.POSITION, "item_pos", "e.*")
    rows = rows.filter(F.col("error") & F.col("host").isNotNull() & F.col("at").isNotNull()).drop("error")
    return hub.distinct_positions(rows, ["item_pos"]).select("hub", F.upper("host").alias("host"), "at")


def host_incidents(spark: SparkSession, root: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Each host's errors from all its logs, joined into incidents wherever no longer gap lies between them."""
    errors = _errors(spark, root, ["wad", "lad", "aclog"])
    # Errors in one stretch as long as the gap always belong together.
    stretch = F.floor(F.unix_micros("at") / F.lit(gap_seconds * 1_000_000))
    parts = errors.groupBy("host", stretch.alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("errors"), F.collect_set("hub").alias("hubs"))
    order = Window.partitionBy("host").orderBy("stretch")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap_seconds * 1_000_000
    parts = parts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
    return parts.withColumn("incident", F.sum("apart").over(order)).groupBy("host", "incident").agg(
        F.min("first").alias("start_time"), F.max("last").alias("end_time"), F.sum("errors").alias("errors"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hubs")))).alias("hubs")).drop("incident")


def errors_around_changes(spark: SparkSession, root: str, around_seconds: int = AROUND_SECONDS) -> DataFrame:
    """Every successful change to a host, with the host's errors in the hour before and the hour from then on.

    Three points in time are looked up for each change in the host's running total of errors, so no pair of a change and an
    error is ever listed.  The total up to a point is that of the minutes before plus that within its minute.
    """
    docs = object_documents(spark, root, ["aclog"], keep=())
    changes = docs.select(*hub.POSITION, _text("$.resultType", "doc").alias("result"), F.upper(last_segment(V.field("doc", "$.resourceId"))).alias("host"),
                          F.upper(_text("$.operationName", "doc")).alias("operation"), V.as_time(V.field("doc", "$.time")).alias("change_time"))
    changes = hub.distinct_positions(changes.filter(
        (F.col("result") == "Success") & F.col("host").isNotNull() & F.col("operation").isNotNull() & F.col("change_time").isNotNull()))
    micros = F.unix_micros("change_time")
    looks = F.array(*[F.struct((micros + side * around_seconds * 1_000_000).alias("at"), F.lit(side).alias("side")) for side in (-1, 0, 1)])
    points = changes.select("partition", "sequence_number", "host", "operation", "change_time", F.inline(looks)).withColumn("errors", F.lit(0))
    found = _errors(spark, root, ["wad"]).groupBy("host", F.unix_micros("at").alias("at")).agg(F.count(F.lit(1)).alias("errors"))
    both = points.unionByName(found, allowMissingColumns=True).withColumn("minute", F.floor(F.col("at") / 60_000_000))
    earlier = Window.partitionBy("host").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = both.groupBy("host", "minute").agg(F.sum("errors").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    within = Window.partitionBy("host", "minute").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    looked = both.withColumn("inside", F.coalesce(F.sum("errors").over(within), F.lit(0))).filter("side is not null")
    totals = looked.join(minutes.select("host", "minute", "before"), ["host", "minute"])
    upto = lambda side: F.max(F.when(F.col("side") == side, F.col("before") + F.col("inside")))
    return totals.groupBy("partition", "sequence_number", "host", "operation", "change_time").agg(
        (upto(0) - upto(-1)).alias("errors_before"), (upto(1) - upto(0)).alias("errors_after"))

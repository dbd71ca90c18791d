"""Network flow-log jobs: flattened tuples, denied traffic, top talkers, rule activity, host groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import components
from ..operators import flows as FL
from ..sources import hub
from .common import array_documents

TUPLE_KEY = ["element_pos", "rule_pos", "mac_pos", "tuple_pos"]


def _tuples(spark: SparkSession, root: str) -> DataFrame:
    els = array_documents(spark, root, ["nw"], keep=())
    typed = FL.typed_tuples(FL.explode_tuples(els))
    return hub.distinct_positions(typed, TUPLE_KEY)


def flow_tuples(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per flow tuple of each valid flow-log message."""
    t = _tuples(spark, root)
    return t.select("partition", "sequence_number", *TUPLE_KEY[:2], "rule", "mac_pos", "mac", "tuple_pos",
                    *FL.TUPLE_FIELDS)


def denied_inbound_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Denied inbound flows per destination address and port, with distinct sources."""
    t = _tuples(spark, root).filter((F.col("decision") == "D") & (F.col("direction") == "I"))
    return t.groupBy("dst_ip", "dst_port").agg(
        F.count(F.lit(1)).alias("flows"), F.countDistinct("src_ip").alias("sources"),
        F.min("flow_time").alias("first_time"), F.max("flow_time").alias("last_time"))


def top_talkers_by_bytes(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Source addresses moving the most bytes through allowed flows."""
    t = _tuples(spark, root).filter(F.col("decision") == "A")
    b = F.coalesce(F.col("bytes_out"), F.lit(0)) + F.coalesce(F.col("bytes_in"), F.lit(0))
    agg = t.groupBy("src_ip").agg(F.sum(b).cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("flows"))
    best = agg.orderBy(F.desc("bytes"), F.asc("src_ip")).limit(top)
    w = Window.orderBy(F.desc("bytes"), F.asc("src_ip"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "src_ip", "bytes", "flows")


def flows_by_rule_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly allowed and denied flow counts per security rule."""
    t = _tuples(spark, root)
    return t.groupBy("rule", F.date_trunc("hour", "flow_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"), F.count_if(F.col("decision") == "A").alias("allowed"),
        F.count_if(F.col("decision") == "D").alias("denied"))


def flow_host_components(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that talk to each other, directly or through others, grouped into components."""
    t = _tuples(spark, root).filter((F.col("decision") == "A") & F.col("src_ip").isNotNull()
                                    & F.col("dst_ip").isNotNull())
    edges = t.select(F.col("src_ip").alias("a"), F.col("dst_ip").alias("b")).distinct()
    return components.connected_components(edges, order_key=components.ipv4_order)

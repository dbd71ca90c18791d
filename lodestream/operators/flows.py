"""Network flow tuples: flattening flow-log documents to one typed row per tuple.

A flow-log document holds ``properties.flows[]`` (one per security rule), each
with ``flows[]`` (one per MAC address), each with ``flowTuples[]``: version-2
comma-separated strings of 13 fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import values as V

# Field order of a version-2 flow tuple.
TUPLE_FIELDS = ("flow_time", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "direction",
                "decision", "state", "packets_out", "bytes_out", "packets_in", "bytes_in")


def explode_tuples(df: DataFrame, element: str = "element") -> DataFrame:
    """One row per flow tuple string under each flow-log element.

    Adds rule_pos, rule, mac_pos, mac, tuple_pos and ``tuple`` (the raw text;
    null when the entry is not a JSON string).
    """
    rules = df.select("*", F.posexplode(V.field(F.col(element), "$.properties.flows")
                                         .try_cast("array<variant>")).alias("rule_pos", "rule_v")).drop(element)
    macs = rules.select("*", F.posexplode(V.field(F.col("rule_v"), "$.flows").try_cast("array<variant>"))
                        .alias("mac_pos", "mac_v"))
    tuples = macs.select("*", F.posexplode(V.field(F.col("mac_v"), "$.flowTuples").try_cast("array<variant>"))
                         .alias("tuple_pos", "tuple_v"))
    return tuples.select(
        *[c for c in tuples.columns if c not in ("rule_v", "mac_v", "tuple_v", "rule_pos", "mac_pos", "tuple_pos")],
        F.col("rule_pos").cast("int").alias("rule_pos"),
        V.as_string(V.field(F.col("rule_v"), "$.rule")).alias("rule"),
        F.col("mac_pos").cast("int").alias("mac_pos"),
        V.as_string(V.field(F.col("mac_v"), "$.mac")).alias("mac"),
        F.col("tuple_pos").cast("int").alias("tuple_pos"),
        V.as_string(F.col("tuple_v")).alias("tuple"),
    )


def typed_tuples(df: DataFrame, tuple_col: str = "tuple") -> DataFrame:
    """Split 13-field tuple strings into typed columns; other strings are dropped."""
    parts = F.split(F.col(tuple_col), ",", -1)
    p = [F.get(parts, i) for i in range(13)]

    def count(c):
        return F.when(c != F.lit(""), c.try_cast("bigint"))

    return (df.filter(F.array_size(parts) == 13)
              .select(*[c for c in df.columns if c != tuple_col],
                      V.epoch_seconds(p[0].try_cast("bigint")).alias("flow_time"),
                      p[1].alias("src_ip"), p[2].alias("dst_ip"),
                      p[3].try_cast("int").alias("src_port"), p[4].try_cast("int").alias("dst_port"),
                      p[5].alias("protocol"), p[6].alias("direction"), p[7].alias("decision"),
                      p[8].alias("state"),
                      count(p[9]).alias("packets_out"), count(p[10]).alias("bytes_out"),
                      count(p[11]).alias("packets_in"), count(p[12]).alias("bytes_in")))

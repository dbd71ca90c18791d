"""Diagnostic records: the elements of a Windows diagnostic message's ``records`` list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import values as V


def record_list(doc) -> Column:
    """The top-level ``records`` of a document as array<variant> (null if not a list)."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return V.field(d, "$.records").try_cast("array<variant>")


def explode_records(df: DataFrame, doc: str = "doc") -> DataFrame:
    """One row per record with 0-based ``record_pos`` and the record in ``rec``."""
    return (df.select("*", F.posexplode(record_list(doc)).alias("record_pos", "rec"))
              .drop(doc)
              .withColumn("record_pos", F.col("record_pos").cast("int")))


def record_columns(rec: str = "rec") -> dict:
    """Typed columns of a record, by the Windows diagnostic mapping."""
    r = F.col(rec)
    return {
        "record_time": V.as_time(V.field(r, "$.time")),
        "category": V.as_string(V.field(r, "$.category")),
        "level": V.as_string(V.field(r, "$.level")),
        "role_instance": V.as_string(V.field(r, "$.properties.RoleInstance")),
        "provider_name": V.as_string(V.field(r, "$.properties.ProviderName")),
        "channel": V.as_string(V.field(r, "$.properties.Channel")),
        "event_id": V.as_int(V.field(r, "$.properties.EventId")),
        "prop_level": V.as_int(V.field(r, "$.properties.Level")),
    }


def with_record_columns(df: DataFrame, names, rec: str = "rec") -> DataFrame:
    cols = record_columns(rec)
    return df.select(*[c for c in df.columns if c != rec], *[cols[n].alias(n) for n in names])


ERROR_LEVELS = (1, 2)


def is_error(prop_level: str = "prop_level") -> Column:
    """Error and critical records: properties.Level 1 or 2."""
    return F.col(prop_level).isin(*ERROR_LEVELS)

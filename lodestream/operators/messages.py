"""Parsed messages: validated documents at distinct positions.

Parsing happens where the rows are read; only the extracted columns travel
through the shuffle that removes replayed copies of a position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payloads
from ..sources.hub import POSITION, distinct_positions


def classified(df: DataFrame, shape=payloads.OBJECT) -> DataFrame:
    """Envelopes with ``text``, ``doc`` (parsed value when good) and ``reason``."""
    return payloads.with_classification(df, body="body", shape=shape)


def good_documents(df: DataFrame, shape=payloads.OBJECT) -> DataFrame:
    """Rows whose body is good for ``shape``, with the parsed value in ``doc``."""
    return payloads.keep_good(classified(df, shape))


def array_elements(df: DataFrame, value: str = "doc") -> DataFrame:
    """One row per element of a parsed array, with 0-based ``element_pos``."""
    return df.select("*", F.posexplode(F.col(value).try_cast("array<variant>")).alias("element_pos", "element")) \
             .drop(value)


def shaped_documents(df: DataFrame, shapes: dict) -> DataFrame:
    """Documents of several hubs, each hub parsed under its own shape.

    Object messages give one document (element_pos 0), array messages one per
    element.  ``shapes`` maps hub to 'object' or 'array'.
    """
    shape_col = F.lit(None).cast("string")
    for hub, shape in shapes.items():
        shape_col = F.when(F.col("hub") == F.lit(hub), F.lit(shape)).otherwise(shape_col)
    good = payloads.keep_good(payloads.with_classification(df.filter(F.col("hub").isin(*shapes)), shape=shape_col))
    arr = F.col("doc").try_cast("array<variant>")
    wrapped = F.when(arr.isNotNull(), arr).otherwise(F.array(F.col("doc")))
    return good.select("*", F.posexplode(wrapped).alias("element_pos", "document")).drop("doc")


def dedupe(df: DataFrame, extra_keys=()) -> DataFrame:
    return distinct_positions(df, extra_keys)


__all__ = ["classified", "good_documents", "array_elements", "shaped_documents", "dedupe", "POSITION"]

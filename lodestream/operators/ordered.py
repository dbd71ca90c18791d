"""Previous rows and stretches of equal rows within ordered groups, without one task per group.

``lag`` over a window partitioned by the group puts a whole group into one
task; a group that holds a third of all rows (a hot stream partition's
checkpoint history) would make that task the whole job.  Here the rows are
range-partitioned on (group, order) instead, so a large group is cut into
consecutive slices of similar size:

1. inside each (slice, group) the previous row comes from ``lag``;
2. the first row of a (slice, group) takes the last row of the same group in
   the nearest earlier slice that holds it.  Those last rows are one per
   (slice, group), and a second ``lag`` over them, ordered by slice, links
   each slice to its predecessor.

Equal (group, order) values fall into the same slice, so ties are handled as
the plain window would handle them.  The sliced rows are checkpointed to the
shared checkpoint folder before both steps read them, so both see the same
slice numbers even if adaptive execution coalesces partitions or an executor
is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import session


def _sliced(df: DataFrame, keys: list[str], order: list[str], slices: int | None) -> DataFrame:
    """``df`` cut into ranges of (keys, order), each row with the number of its range in ``_slice``."""
    spark = df.sparkSession
    # Without a default of our own: Spark checks one even where it isn't used, and has its own where the setting is missing.
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    n = slices or (int(configured) if configured.isdigit() else spark.sparkContext.defaultParallelism)
    session.workspace(spark)
    return df.repartitionByRange(n, *keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()


def previous_in_order(df: DataFrame, keys, order, value: str, out: str = "previous",
                      slices: int | None = None) -> DataFrame:
    """``df`` with ``out``: ``value`` of the row just before, per ``keys`` in ``order``.

    The first row of a group gets null.  ``slices`` is the number of range
    partitions (default ``spark.sql.shuffle.partitions``, or the default
    parallelism when that is not a number).
    """
    keys, order = list(keys), list(order)
    ranged = _sliced(df, keys, order, slices)
    in_slice = Window.partitionBy("_slice", *keys).orderBy(*order)
    local = (ranged.withColumn(out, F.lag(value).over(in_slice))
                   .withColumn("_first", F.row_number().over(in_slice) == 1))
    order_struct = F.struct(*[F.col(c) for c in order])
    tails = ranged.groupBy("_slice", *keys).agg(F.max_by(F.col(value), order_struct).alias("_tail"))
    across = Window.partitionBy(*keys).orderBy("_slice")
    links = tails.select("_slice", *keys, F.lag("_tail").over(across).alias("_before"))
    joined = local.join(links, ["_slice", *keys], "left")
    filled = F.when(F.col("_first"), F.col("_before")).otherwise(F.col(out))
    return joined.withColumn(out, filled).drop("_slice", "_first", "_before")


def equal_stretches(df: DataFrame, keys, order: str, flag: str, total: str, slices: int | None = None) -> DataFrame:
    """The longest stretches of rows with the same ``flag``, per ``keys`` in ``order`` (unique within the keys).

    One row per stretch: keys, ``flag``, first and last (its ends in ``order``), rows, and the sum of ``total``.  Stretches
    are found in each slice; only a slice's first and last one of a group can go on in another, so only these are put in order
    for the whole group.
    """
    keys = list(keys)
    group = Window.partitionBy("_slice", *keys)
    in_slice = group.orderBy(order)
    changed = F.coalesce(F.col(flag) != F.lag(flag).over(in_slice), F.lit(False)).cast("int")
    parts = _sliced(df, keys, [order], slices).withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(in_slice))
    ends = (F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows").alias("rows"), F.sum(total).alias(total))
    parts = parts.groupBy("_slice", *keys, "_run", flag).agg(
        F.min(order).alias("first"), F.max(order).alias("last"), F.count(F.lit(1)).alias("rows"), F.sum(total).alias(total))
    parts = parts.withColumn("_edge", (F.col("_run") == 0) | (F.col("_run") == F.max("_run").over(group)))
    across = Window.partitionBy(*keys).orderBy("_slice", "_run")
    goes_on = (F.lag("_slice").over(across) != F.col("_slice")) & (F.lag(flag).over(across) == F.col(flag))
    edges = parts.filter("_edge").withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    edges = edges.withColumn("_stretch", F.sum("_new").over(across)).groupBy(*keys, "_stretch", flag).agg(*ends)
    columns = [*keys, flag, "first", "last", "rows", total]
    return parts.filter("not _edge").select(*columns).unionByName(edges.select(*columns))

"""Connected components of an undirected graph given as an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each round rewires every edge
towards the smallest vertex seen in a neighbourhood, so components collapse
into stars around their smallest vertex in a logarithmic number of rounds.
Each step is a partially aggregated group-by and a join; the edge set is
checkpointed to the shared checkpoint folder every round, so lineage stays
short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session


def ipv4_order(c: Column) -> Column:
    """Sort key for addresses: dotted IPv4 as a 32-bit unsigned number, then the text.

    Text that is not a dotted IPv4 address sorts after every IPv4 address.
    """
    parts = F.split(c, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    valid = (F.array_size(parts) == 4) & c.rlike(r"^\d{1,3}(\.\d{1,3}){3}\z")
    for o in octets:
        valid = valid & o.between(0, 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.struct(F.when(valid, number).otherwise(F.lit(1 << 40)).alias("n"), c.alias("t"))


def _symmetric(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link each larger neighbour of u to the smallest vertex of u's neighbourhood."""
    low = e.groupBy("u").agg(F.min("v").alias("m"))
    return (e.join(low, "u").filter(F.col("v") > F.col("u"))
             .select(F.col("v").alias("u"), F.least("m", "u").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = e.filter(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, order_key=ipv4_order, max_rounds: int = 200) -> DataFrame:
    """Label each vertex with the smallest vertex of its component.

    ``edges`` has columns ``a`` and ``b``.  Returns (ip, component, size).
    """
    spark = edges.sparkSession
    session.workspace(spark)
    keyed = edges.select(order_key(F.col("a")).alias("u"), order_key(F.col("b")).alias("v"))
    vertices = keyed.select(F.col("u").alias("id")).unionByName(keyed.select(F.col("v").alias("id"))) \
        .distinct().checkpoint()
    e, seen = _symmetric(keyed).checkpoint(), None
    for _ in range(max_rounds):
        e = _symmetric(_small_star(_symmetric(_large_star(e)))).checkpoint()
        # A round that changes no edge leaves their number and the sum of their hashes as they were.
        state = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = e.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("id"), F.least("m", "u").alias("label"))
    labels = vertices.join(roots, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("id.t").alias("ip"), F.col("label.t").alias("component"),
                                              F.col("size").cast("bigint"))

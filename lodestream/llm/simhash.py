"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Every shingle of words votes on each bit of a document's fingerprint, so documents that share most shingles get
fingerprints a few bits apart.  To find those pairs, fingerprints are dealt into shards of which two close ones always
share one, and each shard is searched with a BK-tree: a node's children are keyed by their Hamming distance to it, and
a search within radius r follows only the edges from d - r to d + r, where d is its distance to the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import common
from .components import smallest_reachable

WORDS, DISTANCE, SEED = 3, 2, 42
#: A fingerprint is cut into this many blocks, and a shard holds those that agree in all but DISTANCE of them.
BLOCKS = 8


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, ASCII letters in lower case.  No words: 0."""
    import xxhash

    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(sizes)
    last = min(words, len(tokens)) - 1
    hashed = xxhash.xxh64_intdigest
    spans = zip((ends - sizes)[:len(ends) - last].tolist(), (ends[last:] - 1).tolist())
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.ascontiguousarray(hashes[i:i + (1 << 16)].astype(">u8")).view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, digest and fp (the fingerprint as a signed 64-bit integer) of every document."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in b.column(2)],
                          np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(fp.view(np.int64))],
                                             names=["doc_id", "digest", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", common.text_digest(F.col("text")).alias("digest"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(of, f"doc_id {kind}, digest bigint, fp bigint")


class BKTree:
    """A BK-tree over distinct 64-bit fingerprints, searched for many of them at a time."""

    def __init__(self, points: np.ndarray):
        self.points = points
        #: For each node, the rows of its subtree by distance: {distance: child}.
        self.children: list[dict[int, int]] = [{} for _ in points]
        waiting = [(0, np.arange(1, len(points)))] if len(points) else []
        while waiting:
            node, below = waiting.pop()
            if not len(below):
                continue
            d = np.bitwise_count(points[below] ^ points[node])
            for k in np.unique(d).tolist():
                same = below[d == k]
                self.children[node][k] = int(same[0])
                waiting.append((int(same[0]), same[1:]))

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, int]]:
        """For each node, the points within ``radius`` of it: (their rows, the node's row)."""
        waiting = [(0, np.arange(len(self.points)))] if len(self.points) else []
        while waiting:
            node, asking = waiting.pop()
            d = np.bitwise_count(self.points[asking] ^ self.points[node]).astype(np.int64)
            yield asking[d <= radius], node
            for k, child in self.children[node].items():
                near = asking[np.abs(d - k) <= radius]
                if len(near):
                    waiting.append((child, near))


def linked(points: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct fingerprint, the row of the one that stands for those it is linked to."""
    lead = np.arange(len(points))

    def top(i: int) -> int:
        while lead[i] != i:
            lead[i] = lead[lead[i]]
            i = lead[i]
        return i

    for rows, node in BKTree(points).links(radius):
        own = top(node)
        for i in np.unique(lead[rows]).tolist():
            other = top(i)
            if other != own:
                lead[max(own, other)] = min(own, other)
                own = min(own, other)
    return np.array([top(i) for i in range(len(points))], np.int64)


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``distance`` or fewer bits apart.

    Two such fingerprints differ in at most ``distance`` of the BLOCKS blocks, so they meet in the shard of the others.
    With 8 blocks and 2 bits, a shard leaves 16 bits free: its tree has 65,536 nodes at most, whatever the input.  A
    shard gives a chain of edges, never all its pairs.
    """
    width = 64 // BLOCKS
    masks = [((1 << 64) - 1) ^ sum(((1 << width) - 1) << (b * width) for b in free)
             for free in combinations(range(BLOCKS), distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).cast("tinyint").alias("i"), F.col("fp").bitwiseAND(F.lit(m)).alias("same"))
                     for i, m in enumerate(signed)])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by shard; a shard may reach from one batch into the next."""
        rest = None
        for part in batches:
            part = part if rest is None else pd.concat([rest, part], ignore_index=True)
            changes = np.flatnonzero((part.i.values[1:] != part.i.values[:-1]) | (part.same.values[1:] != part.same.values[:-1])) + 1
            cut = int(changes[-1]) if len(changes) else 0
            rest = part.iloc[cut:]
            yield edges(part.fp.values[:cut], changes[:-1] if len(changes) else changes)
        if rest is not None:
            yield edges(rest.fp.values, np.array([], np.int64))

    def edges(fp: np.ndarray, cuts: np.ndarray) -> pd.DataFrame:
        a, b = [], []
        starts, ends = np.r_[0, cuts].astype(np.int64), np.r_[cuts, len(fp)].astype(np.int64)
        for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            lead = linked(fp[s:e].view(np.uint64), distance)
            moved = np.flatnonzero(lead != np.arange(e - s))
            a.append(fp[s:e][moved])
            b.append(fp[s:e][lead[moved]])
        join = lambda x: np.concatenate(x) if x else np.array([], np.int64)
        return pd.DataFrame({"a": join(a), "b": join(b)})

    dealt = prints.select("fp").distinct().select("fp", F.explode(keys).alias("k")).select("k.i", "k.same", "fp")
    return (dealt.repartition("i", "same").sortWithinPartitions("i", "same", "fp")
            .mapInPandas(search, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Needs doc_id and text; other columns are ignored.  Returns one row per input row: doc_id, fingerprint (16
    hexadecimal digits), component_id (the group's smallest doc_id; null if all are null) and digest.  Texts without
    words, null ones included, have fingerprint 0 and are linked like any other.  An empty table gives an empty result.
    """
    rows = common.saved(fingerprints(docs, words))
    lowest = common.saved(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    groups = smallest_reachable(links(lowest, distance))
    joined = lowest.join(groups, lowest.fp == groups.id, "left").select("fp", "first_id", F.coalesce("label", "fp").alias("label"))
    smallest = joined.groupBy("label").agg(F.min("first_id").alias("component_id"))
    names = joined.join(smallest, "label").select(F.col("fp").alias("of"), "component_id")
    return rows.join(names, rows.fp == names.of).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "digest")

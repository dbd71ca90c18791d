"""Exact and near duplicates against brute force.  All texts are made up for the tests."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lodestream.llm import common, exact_dedup, simhash
from lodestream.llm.components import smallest_reachable

LONG = " ".join(f"word{i % 700}" for i in range(9000))
ROWS = [(1, "a b"), (2, "ab"), (3, "a\tb\n"), (4, None), (5, ""), (None, "ab"), (6, LONG), (7, LONG + " "), (7, LONG + " "),
        (8, LONG + "x"), (9, "é b"), (10, "éb"), (11, "x" * 20000)]


def expected(rows):
    key = lambda t: re.sub("[\x20\x09-\x0d]", "", t or "")
    out = []
    for i, t in rows:
        group = [(-len(u or ""), j is None, j) for j, u in rows if key(u) == key(t)]
        best = min(group, key=lambda g: (g[0], g[1], g[2] or 0))
        out.append((i, best[2], len(group), (-len(t or ""), i) == (best[0], best[2])))
    return sorted(out, key=str)


@pytest.mark.parametrize("digest", [exact_dedup._digest, lambda c: F.length(c).cast("bigint")])
def test_exact_duplicates_even_when_digests_clash(table, digest):
    found = exact_dedup.exact_duplicates(table(ROWS), digest=digest).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found), key=str) == expected(ROWS)


def test_chunks_join_to_the_text_and_stay_within_bounds(table):
    parts = table([(1, LONG), (2, "x" * 20000)]).select("text", exact_dedup.chunks(F.col("text"), 64, 512).alias("c")).collect()
    for r in parts:
        assert "".join(r.c) == r.text and max(map(len, r.c)) <= 512


def test_empty_tables(table):
    assert exact_dedup.exact_duplicates(table([])).count() == 0
    assert simhash.near_duplicates(table([])).count() == 0


def test_keep_rows_leaves_one_of_equal_rows_and_the_own_columns(table):
    docs = table(ROWS)
    kept = common.keep_rows(docs, exact_dedup.exact_duplicates(docs).filter("kept"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i, _, _, stays in expected(ROWS) if stays})


def slow_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_brute_force(table):
    base = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(base[:i] + [f"x{i}"] + base[i:])) for i in range(1, 40)] + [*ROWS, (50, "Ä B"), (51, "Ä b c D")]
    prints = [slow_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    lowest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    found = simhash.near_duplicates(table(rows)).collect()
    want = sorted(((i, f"{p:016x}", lowest[g]) for (i, _), p, g in zip(rows, prints, group)), key=str)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in found), key=str) == want


def test_tree_finds_every_close_pair():
    r = np.random.default_rng(1)
    points = np.unique(np.r_[r.integers(0, 1 << 12, 300), r.integers(0, 1 << 62, 50)].astype(np.uint64))
    found = {(int(a), b) for rows, b in simhash.BKTree(points).links(2) for a in rows}
    n = range(len(points))
    assert found == {(a, b) for a in n for b in n if int(points[a] ^ points[b]).bit_count() <= 2}


def test_smallest_reachable_follows_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(-5, 60)] + [(100, 90)], "a bigint, b bigint")
    labels = {r.id: r.label for r in smallest_reachable(edges).collect()}
    assert labels == {**{i: -5 for i in range(-5, 61)}, 100: 90, 90: 90}

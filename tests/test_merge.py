"""Merging new documents: surplus copies, counts and the written collection."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

import model
from lodestream.operators.merge import surplus_copies
from lodestream.sources import hub

DROPPED = ("_key", "_id", "_rev", "processor", "date_processed")


def _brute_surplus(rows, stored):
    by_digest = collections.defaultdict(list)
    for d, h, p, s in rows:
        by_digest[d].append((h, p, s))
    out = set()
    for d, positions in by_digest.items():
        for pos in sorted(positions)[stored.get(d, 0):]:
            out.add((d,) + pos)
    return out


def test_surplus_copies_match_position_order(spark):
    # Made-up positions: payload "hot" spans many chunks of four sequence
    # numbers in two partitions, others sit inside or across chunk borders.
    rows = [("hot", "h", "0", s) for s in range(0, 40)] + [("hot", "h", "1", s) for s in range(3, 17, 2)]
    rows += [("a", "h", "0", 100), ("a", "h", "0", 103), ("a", "h", "1", 2), ("b", "g", "0", 7), ("c", "h", "0", 5)]
    for stored in ({}, {"hot": 1, "a": 5}, {"hot": 9, "a": 2, "b": 1}, {"hot": 46, "c": 0}, {"hot": 47, "zzz": 3}):
        inc = spark.createDataFrame(rows, "digest string, hub string, partition string, sequence_number bigint")
        sc = spark.createDataFrame(list(stored.items()), "digest string, stored bigint")
        got = {tuple(r) for r in surplus_copies(inc, sc, chunk_size=4)
               .select("digest", "hub", "partition", "sequence_number").collect()}
        assert got == _brute_surplus(rows, stored), stored


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _payload(v):
    return json.dumps({k: x for k, x in v.items() if k not in DROPPED}, sort_keys=True)


def test_previous_in_order_matches_a_plain_lag(spark):
    from lodestream.operators.ordered import previous_in_order
    # Made-up rows: group "hot" spans many slices, with ties and gaps between groups.
    rows = [("hot", t // 3, (t * 7) % 50) for t in range(120)] + [("a", 5, 1), ("a", 2, 9), ("b", 1, 4)]
    rows += [("c", t, 100 - t) for t in range(10)]
    df = spark.createDataFrame(rows, "g string, t bigint, v bigint")
    want = {}
    by_group = collections.defaultdict(list)
    for g, t, v in rows:
        by_group[g].append((t, v))
    for g, items in by_group.items():
        items.sort()
        for i, (t, v) in enumerate(items):
            want.setdefault((g, t, v), set()).add(items[i - 1][1] if i else None)
    for slices in (1, 3, 16):
        got = previous_in_order(df, ["g"], ["t", "v"], "v", "prev", slices=slices).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r.prev in want[(r.g, r.t, r.v)], (slices, r)


def test_checkpoint_regressions_without_a_set_number_of_partitions(default_shuffle):
    rows = [("wad", "g", "0", str(s), s, dt.datetime(2026, 3, 1, h)) for h, s in enumerate([5, 9, -1, 4])]
    got = hub.checkpoint_regressions(default_shuffle.createDataFrame(rows, hub.CHECKPOINT_SCHEMA)).collect()
    assert [(r.sequence_number, r.previous_sequence) for r in got] == [(-1, 9)]

"""Gaps of collections against a plain-Python reading of the same messages and documents."""

import random
from collections import Counter, defaultdict

import model
import pytest

from lodestream.functions.documents import STAMP_FIELDS
from lodestream.operators.ordered import equal_stretches
from lodestream.plans import gaps


def payload(value):
    return model.canonical(model.numbers_as_float({k: v for k, v in value.items() if k not in STAMP_FIELDS}))


def stretches(rows):
    """(first, last, rows, total) of each longest run of (order, total) pairs with a total above zero."""
    out, open_run = [], None
    for n, total in sorted(rows):
        if not total:
            open_run = None
        elif open_run is None:
            open_run = [n, n, 1, total]
            out.append(open_run)
        else:
            open_run[1:] = n, open_run[2] + 1, open_run[3] + total
    return [tuple(r) for r in out]


@pytest.mark.parametrize("slices", [1, 7])
@pytest.mark.parametrize("share", [0.1, 0.5, 0.97, 1.0])
def test_stretches_across_slices(spark, slices, share):
    r = random.Random(6)
    rows = [("hot" if i % 5 else f"k{i % 3}", i, r.randrange(1, 4) if r.random() < share else 0) for i in range(600)]
    df = spark.createDataFrame([(*x, x[2] > 0) for x in rows], "k string, n bigint, total bigint, flag boolean")
    got = [(x.k, x["first"], x["last"], x.rows, x.total) for x in equal_stretches(df, ["k"], "n", "flag", "total", slices).filter("flag").collect()]
    want = [(k, *s) for k in {x[0] for x in rows} for s in stretches([x[1:] for x in rows if x[0] == k])]
    assert sorted(got) == sorted(want)


def test_stretches_without_a_set_number_of_partitions(default_shuffle):
    df = default_shuffle.createDataFrame([("a", i, 1, i != 3) for i in range(6)], "k string, n bigint, total bigint, flag boolean")
    got = equal_stretches(df, ["k"], "n", "flag", "total").filter("flag").collect()
    assert sorted((x["first"], x["last"], x.rows, x.total) for x in got) == [(0, 2, 3, 3), (4, 5, 2, 2)]


@pytest.mark.parametrize("name", ["small", "odd"])
def test_gaps_are_found_and_filled_once(spark, request, tmp_path, name):
    root = request.getfixturevalue(name)
    read = lambda table: [r.asDict() for r in spark.read.parquet(f"{root}/{table}.parquet").collect()]
    held, stored = defaultdict(set), read("stored_documents")
    for r in stored:
        try:
            value = model.loads_exact(r["document"] or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            held[r["collection"]].add(payload(value))
    messages, added = model.positions(read("hub_messages")), Counter()
    want = []
    for feed in {r["feed"]: r for r in read("feed_config")}.values():
        if feed["hub"] is None or feed["target_kind"] != "collection" or feed["body_shape"] == "raw":
            continue
        lacking = defaultdict(list)
        for (hub, partition, n), r in messages.items():
            if hub == feed["hub"]:
                reason, value = model.classify(None if r["body"] is None else bytes(r["body"]), feed["body_shape"])
                items = value if isinstance(value, list) else [value]
                if reason is None and items:
                    lacking[partition].append((n, sum(payload(v) not in held[feed["target_name"]] for v in items)))
        for partition, rows in lacking.items():
            added[feed["target_name"]] += sum(total for _, total in rows)
            want += [(feed["feed"], partition, *s) for s in stretches(rows)]
    folder = str(tmp_path / "filled")
    got = gaps.backfill_collection_gaps(spark, root, folder=folder)
    assert got.columns == ["feed", "partition", "from_sequence", "to_sequence", "messages", "documents"]
    assert want and sorted(map(tuple, got.collect())) == sorted(want)
    filled = spark.read.parquet(folder)
    before, after = Counter(r["collection"] for r in stored), Counter(r.collection for r in filled.select("collection").collect())
    assert after == before + added
    assert {r["doc_key"] for r in stored} <= {r.doc_key for r in filled.select("doc_key").collect()}
    assert gaps.backfill_collection_gaps(spark, root, stored=filled, folder=str(tmp_path / "again")).count() == 0

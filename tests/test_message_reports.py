"""Message-level reports agree with plain-Python readings of the landed messages."""

import collections
import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

import model
from lodestream.plans import messages

STAMPS = {"_key", "_id", "_rev", "processor", "date_processed"}


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _positions(root):
    return model.positions(pq.read_table(f"{root}/hub_messages.parquet").to_pylist())


def _shapes(root):
    return {r["feed"]: r["body_shape"] for r in pq.read_table(f"{root}/feed_config.parquet").to_pylist()}


def _day(t):
    return t.astimezone(dt.timezone.utc).date()


def test_bad_message_quarantine_and_rate(spark, root):
    shapes = _shapes(root)
    bad, per_day = {}, collections.defaultdict(lambda: [0, 0])
    for (h, p, s), r in _positions(root).items():
        why, _ = model.classify(r["body"], shapes.get(h))
        day = per_day[(h, _day(r["enqueued_time"]))]
        day[0] += 1
        if why is not None:
            bad[(h, p, s)] = (why, r["body"])
            day[1] += 1
    got = {(r.hub, r.partition, r.sequence_number): (r.reason, r.body)
           for r in messages.bad_message_quarantine(spark, root).collect()}
    assert got == bad
    rates = {(r.hub, r.day): (r.messages, r.bad, r.bad_ratio)
             for r in messages.bad_message_rate_by_hub_day(spark, root).collect()}
    assert rates == {k: (n, b, b / n) for k, (n, b) in per_day.items()}


def test_schema_drift_by_day(spark, root):
    days = collections.defaultdict(set)
    for (h, _, _), r in _positions(root).items():
        if h not in ("aclog", "lad", "wad", "nw"):
            continue
        why, v = model.classify(r["body"], "array" if h == "nw" else "object")
        for doc in ([] if why else (v if h == "nw" else [v])):
            for k in doc:
                days[(h, k)].add(_day(r["enqueued_time"]))
    want = {k: (min(d), max(d), len(d)) for k, d in days.items()}
    got = {(r.hub, r.field): (r.first_day, r.last_day, r.days)
           for r in messages.schema_drift_by_day(spark, root).collect()}
    assert got == want


def test_stamp_documents(spark, root):
    positions = set(_positions(root))
    rows = messages.stamp_documents(spark, root).collect()
    assert {(r.hub, r.partition, r.sequence_number) for r in rows} == positions and len(rows) == len(positions)
    assert len({r._key for r in rows}) == len(rows)
    assert {(r.processor, r.date_processed) for r in rows} == {("Processed By Pyspark", "2026-04-01 00:00:00")}
    again = {(r.hub, r.partition, r.sequence_number): r._key for r in messages.stamp_documents(spark, root).collect()}
    assert again == {(r.hub, r.partition, r.sequence_number): r._key for r in rows}


def test_row_to_document(spark, root):
    want = collections.Counter()
    for r in pq.read_table(f"{root}/hub_messages.parquet").to_pylist():
        t = r["enqueued_time"].astimezone(dt.timezone.utc)
        doc = {k: r[k] for k in ("hub", "partition", "offset", "sequence_number", "partition_key", "content_type")}
        doc["enqueued_time"] = t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        want[(r["hub"], r["partition"], r["sequence_number"], model.canonical(doc))] += 1
    got = collections.Counter((r.hub, r.partition, r.sequence_number, model.canonical(json.loads(r.document)))
                              for r in messages.row_to_document(spark, root).collect())
    assert got == want


def test_parse_typed_message(spark, root):
    want = {}
    for (h, p, s), r in _positions(root).items():
        if h != "lad":
            continue
        why, v = model.classify(r["body"], "object")
        if why is None:
            want[(p, s)] = tuple(model.as_str(v.get(k)) for k in ("time", "level", "resourceId"))
    got = {(r.partition, r.sequence_number): (r.time, r.level, r.resourceId)
           for r in messages.parse_typed_message(spark, root).collect()}
    assert got == want


def test_size_quantiles_and_distinct_keys_within_bounds(spark, root):
    sizes, keys, counts = collections.defaultdict(list), collections.defaultdict(set), collections.Counter()
    for (h, _, _), r in _positions(root).items():
        if r["body"] is not None:
            sizes[h].append(len(r["body"]))
        day = _day(r["enqueued_time"])
        counts[(h, day)] += 1
        if r["partition_key"] is not None:
            keys[(h, day)].add(r["partition_key"])
    for r in messages.message_size_quantiles(spark, root).collect():
        values = sorted(sizes[r.hub])
        assert r.messages == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == got]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(0.01 * len(values), 1)
    for r in messages.distinct_keys_approx(spark, root).collect():
        exact = len(keys[(r.hub, r.day)])
        assert r.messages == counts[(r.hub, r.day)] and abs(r.distinct_keys - exact) <= max(0.05 * exact, 1)

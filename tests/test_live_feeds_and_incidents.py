"""Resumed feeds, live indexes, the event log and incidents against plain-Python readings of the same messages."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

import model
import pytest
from pyspark.sql import functions as F

from lodestream.plans import incidents

SHAPES = {"aclog": "object", "lad": "object", "wad": "object", "nw": "array"}


@pytest.fixture(params=["small", "odd"])
def tables(request, spark):
    root = request.getfixturevalue(request.param)
    read = lambda name: [r.asDict() for r in spark.read.parquet(f"{root}/{name}.parquet").collect()]
    return root, read


def good(rows, hubs):
    for (hub, partition, n), r in model.positions(rows).items():
        if hub in hubs:
            reason, value = model.classify(None if r["body"] is None else bytes(r["body"]), SHAPES[hub])
            if reason is None:
                yield hub, partition, n, r, value


def get(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def last(value):
    return value.rsplit("/", 1)[-1].upper() if isinstance(value, str) else None


def upper(value):
    return value.upper() if isinstance(value, str) else None


def records(value):
    found = get(value, "records")
    return list(enumerate(found)) if isinstance(found, list) else []


def when(value):
    """A time from the years 1 to 9999, else none."""
    try:
        return model.any_time(value)
    except (OverflowError, ValueError):
        return None


def test_event_log_holds_every_event(spark, tables):
    root, read = tables
    expected = set()
    for hub, partition, n, _, value in good(read("hub_messages"), SHAPES):
        for i, e in records(value) if hub == "wad" else enumerate(value) if hub == "nw" else [(0, value)]:
            if isinstance(e, dict):
                p = lambda name: model.as_str(get(e, "properties", name))
                resource = upper(p("RoleInstance")) if hub == "wad" else last(get(e, "resourceId"))
                name = {"lad": p("Ident"), "wad": p("ProviderName")}.get(hub, model.as_str(get(e, "operationName")))
                message = {"lad": p("Msg"), "wad": p("Description")}.get(hub)
                expected.add((hub, partition, n, i, when(get(e, "time")), resource, model.as_str(get(e, "level")), name, message))
    got = incidents.unified_event_log(spark, root).withColumn("event_time", F.col("event_time").cast("timestamp_ntz")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def errors(rows, hubs):
    for hub, _, _, _, value in good(rows, hubs):
        if hub == "wad":
            for _, r in records(value):
                if model.as_int(get(r, "properties", "Level")) in (1, 2):
                    yield hub, upper(get(r, "properties", "RoleInstance")), when(get(r, "time"))
        elif hub == "lad" and get(value, "properties", "Severity") in ("emerg", "alert", "crit", "err"):
            yield hub, upper(get(value, "properties", "Host")), when(get(value, "time"))
        elif hub == "aclog" and get(value, "resultType") == "Failure":
            yield hub, last(get(value, "resourceId")), when(get(value, "time"))


def test_incidents_join_errors_less_than_half_an_hour_apart(spark, tables):
    root, read = tables
    hosts, expected = defaultdict(list), set()
    for hub, host, at in errors(read("hub_messages"), ("wad", "lad", "aclog")):
        if host is not None and at is not None:
            hosts[host].append((at, hub))
    for host, found in hosts.items():
        runs = []
        for at, hub in sorted(found):
            if not runs or at - runs[-1][-1][0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append((at, hub))
        expected |= {(host, r[0][0], r[-1][0], len(r), tuple(sorted({h for _, h in r}))) for r in runs}
    got = incidents.host_incidents(spark, root).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("start_time", "end_time")})
    assert {(*r[:4], tuple(r[4])) for r in got.collect()} == expected


def test_errors_around_changes_equal_comparing_all_pairs(spark, tables):
    root, read = tables
    rows, expected = read("hub_messages"), set()
    found = [(host, at) for _, host, at in errors(rows, ("wad",)) if host is not None and at is not None]
    hour = dt.timedelta(hours=1)
    for _, partition, n, _, value in good(rows, ("aclog",)):
        host, operation, at = last(get(value, "resourceId")), upper(get(value, "operationName")), when(get(value, "time"))
        if get(value, "resultType") == "Success" and None not in (host, operation, at):
            own = [t for h, t in found if h == host]
            expected.add((partition, n, host, operation, at, sum(at - hour <= t < at for t in own), sum(at <= t < at + hour for t in own)))
    got = incidents.errors_around_changes(spark, root).withColumn("change_time", F.col("change_time").cast("timestamp_ntz"))
    assert {tuple(r) for r in got.collect()} == expected

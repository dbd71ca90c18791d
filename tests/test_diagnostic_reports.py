"""Windows diagnostic reports agree with a plain-Python reading of the records."""

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

import model
from lodestream.plans import diagnostics


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _records(root):
    """(partition, sequence_number, record_pos, enqueued_time, record dict) of every record."""
    out = []
    for (h, p, s), r in model.positions(pq.read_table(f"{root}/hub_messages.parquet").to_pylist()).items():
        if h != "wad":
            continue
        why, v = model.classify(r["body"], "object")
        recs = v.get("records") if why is None else None
        for i, rec in enumerate(recs if isinstance(recs, list) else []):
            rec = rec if isinstance(rec, dict) else {}
            props = rec.get("properties") if isinstance(rec.get("properties"), dict) else {}
            enq = r["enqueued_time"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            out.append((p, s, i, enq, rec, props))
    return out


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_levels_by_instance_hour(spark, root):
    want = collections.Counter()
    for _, _, _, _, rec, props in _records(root):
        inst, level = model.as_str(props.get("RoleInstance")), model.as_str(rec.get("level"))
        t = model.any_time(rec.get("time"))
        if inst is not None and level is not None and t is not None:
            want[(inst, _hour(t), level)] += 1
    got = {(r.role_instance, r.hour, r.level): r.records
           for r in diagnostics.diagnostic_levels_by_instance_hour(spark, root).collect()}
    assert got == dict(want)


def _errors(root):
    for _, _, _, _, rec, props in _records(root):
        inst = model.as_str(props.get("RoleInstance"))
        if inst is not None and model.as_int(props.get("Level")) in (1, 2):
            yield inst, model.any_time(rec.get("time"))


def test_top_error_instances(spark, root):
    counts = collections.Counter(inst for inst, _ in _errors(root))
    ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
    want = [(i + 1, inst, n) for i, (inst, n) in enumerate(ranked)]
    got = sorted(tuple(r) for r in diagnostics.top_error_instances(spark, root).collect())
    assert got == want


def test_error_spike_detection(spark, root):
    hourly = collections.defaultdict(collections.Counter)
    for inst, t in _errors(root):
        if t is not None:
            hourly[inst][_hour(t)] += 1
    want = set()
    for inst, hours in hourly.items():
        if len(hours) < 3:
            continue
        mean = sum(hours.values()) / len(hours)
        std = math.sqrt(sum((c - mean) ** 2 for c in hours.values()) / len(hours))
        want |= {(inst, h, c) for h, c in hours.items() if c > mean + 3 * std}
    got = {(r.role_instance, r.hour, r.errors) for r in diagnostics.error_spike_detection(spark, root).collect()}
    assert got == want


def test_provider_event_summary(spark, root):
    groups = collections.defaultdict(list)
    for _, _, _, _, rec, props in _records(root):
        key = (model.as_str(props.get("ProviderName")), model.as_int(props.get("EventId")),
               model.as_str(props.get("Channel")))
        groups[key].append((model.as_str(props.get("RoleInstance")), model.any_time(rec.get("time"))))
    want = {}
    for key, items in groups.items():
        times = [t for _, t in items if t is not None]
        want[key] = (len(items), len({i for i, _ in items if i is not None}),
                     min(times) if times else None, max(times) if times else None)
    got = {(r.provider_name, r.event_id, r.channel): (r.records, r.instances, r.first_time, r.last_time)
           for r in diagnostics.provider_event_summary(spark, root).collect()}
    assert got == want


def test_late_record_report(spark, root):
    want = {}
    for p, s, i, enq, rec, _ in _records(root):
        t = model.any_time(rec.get("time"))
        if t is not None and (enq - t).total_seconds() > 3600:
            want[(p, s, i)] = (t, enq)
    got = {(r.partition, r.sequence_number, r.record_pos): (r.record_time, r.enqueued_time)
           for r in diagnostics.late_record_report(spark, root).collect()}
    assert got == want

"""Mapping-typed jobs and resource reports agree with plain-Python readings."""

import collections
import json

import pyarrow.parquet as pq
import pytest

import model
from lodestream.plans import messages, search

LEAVES = {"keyword": "STRING", "text": "STRING", "integer": "INT", "long": "BIGINT", "date": "TIMESTAMP"}


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _mapping(root, index="wad-typed"):
    rows = {}
    for r in pq.read_table(f"{root}/mapping_fields.parquet").to_pylist():
        if r["index_name"] == index:
            rows.setdefault(r["field_path"], r["mapping_type"])
    return rows


def test_create_index_from_mapping(spark, root):
    mapping = _mapping(root)
    want = set()
    for path, kind in mapping.items():
        if kind in LEAVES:
            parts = path.split(".")
            depth = sum(1 for i in range(1, len(parts)) if mapping.get(".".join(parts[:i])) == "nested")
            want.add((path, kind, LEAVES[kind], depth))
    got = {tuple(r) for r in search.create_index_from_mapping(spark, root).collect()}
    assert got == want


def _convert(value, kind):
    if kind in ("keyword", "text"):
        return model.as_keyword(value)
    if kind == "integer":
        return model.as_int(value)
    return model.any_time(value)


def _get(obj, path):
    for part in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(part)
    return obj


COLUMNS = {"time": "record_time", "category": "category", "level": "level",
           "properties.RoleInstance": "role_instance", "properties.ProviderName": "provider_name",
           "properties.EventId": "event_id", "properties.Level": "prop_level", "properties.Pid": "pid",
           "properties.Tid": "tid", "properties.Channel": "channel"}


def test_apply_mapping(spark, root):
    mapping = _mapping(root)
    want = {}
    for r in pq.read_table(f"{root}/index_hits.parquet").to_pylist():
        if r["index_name"] != "wad-typed":
            continue
        recs = _get(json.loads(r["source"]), ["decoded_field", "records"])
        recs = [recs] if isinstance(recs, dict) else recs if isinstance(recs, list) else []
        for i, rec in enumerate(recs):
            want[(r["doc_id"], i)] = tuple(
                _convert(_get(rec, rel.split(".")), mapping["decoded_field.records." + rel]) for rel in COLUMNS)
    got = {(r.doc_id, r.record_pos): tuple(r[c] for c in COLUMNS.values())
           for r in search.apply_mapping(spark, root).collect()}
    assert got == want


def test_mapping_violations(spark, root):
    leaves = {p[len("decoded_field.records."):]: k for p, k in _mapping(root).items()
              if k in ("integer", "date") and p.startswith("decoded_field.records.")}
    want = set()
    for (h, p, s), r in model.positions(pq.read_table(f"{root}/hub_messages.parquet").to_pylist()).items():
        if h != "wad":
            continue
        why, v = model.classify(r["body"], "object")
        recs = v.get("records") if why is None else None
        for i, rec in enumerate(recs if isinstance(recs, list) else []):
            for rel, kind in leaves.items():
                x = _get(rec, rel.split("."))
                if x is not None and _convert(x, kind) is None:
                    want.add((p, s, i, "decoded_field.records." + rel, json.dumps(model.numbers_as_float(x))))
    got = {(r.partition, r.sequence_number, r.record_pos, r.field_path,
            json.dumps(model.numbers_as_float(json.loads(r.raw_value))))
           for r in search.mapping_violations(spark, root).collect()}
    assert got == want


def test_resource_last_seen(spark, root):
    items = collections.defaultdict(list)
    for (h, p, s), r in model.positions(pq.read_table(f"{root}/hub_messages.parquet").to_pylist()).items():
        if h not in ("aclog", "lad", "wad"):
            continue
        why, v = model.classify(r["body"], "object")
        if why is not None:
            continue
        if h in ("aclog", "lad"):
            rid, t = model.as_str(v.get("resourceId")), model.iso_time(v.get("time"))
            name = rid.split("/")[-1].upper() if rid is not None else None
            found = [(name, t)]
        else:
            recs = v.get("records") if isinstance(v.get("records"), list) else []
            found = []
            for rec in recs:
                rec = rec if isinstance(rec, dict) else {}
                inst = model.as_str(_get(rec, ["properties", "RoleInstance"]))
                found.append((inst.upper() if inst is not None else None, model.any_time(rec.get("time"))))
        for name, t in found:
            if name and t is not None:
                items[name].append((t, h))
    want = {}
    for name, xs in items.items():
        last = max(t for t, _ in xs)
        want[name] = (last, min(h for t, h in xs if t == last), len(xs))
    got = {r.resource: (r.last_time, r.last_hub, r.items) for r in messages.resource_last_seen(spark, root).collect()}
    assert got == want

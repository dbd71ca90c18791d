"""File, collection and index jobs agree with plain-Python statements of their rules."""

import collections
import datetime as dt
import json
import re

import pyarrow.parquet as pq
import pytest

import model
from lodestream.plans import landing, messages

STAMPS = {"_key", "_id", "_rev", "processor", "date_processed"}


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _listings(root):
    versions = collections.defaultdict(dict)
    for f in pq.read_table(f"{root}/landing_files.parquet").to_pylist():
        if f["path"].endswith(".json"):
            versions[f["path"]][f["modification_time"]] = f
    return versions


def _pieces(content):
    text = content.decode("utf-8", "replace")
    return (text[1:] if text.startswith("\ufeff") else text).split("\n")


def _lines(content):
    for i, piece in enumerate(_pieces(content)):
        line = piece[:-1] if piece.endswith("\r") else piece
        if line:
            yield i + 1, line


def test_landing_bad_and_all_lines(spark, root):
    latest = {p: vs[max(vs)] for p, vs in _listings(root).items()}
    every, bad = collections.Counter(), collections.Counter()
    for p, f in latest.items():
        for n, line in _lines(f["content"]):
            every[(p, n, line)] += 1
            try:
                ok = isinstance(model.loads_exact(line), dict)
            except ValueError:
                ok = False
            if not ok:
                bad[(p, n, line)] += 1
    assert collections.Counter(tuple(r) for r in landing.landing_bad_lines(spark, root).collect()) == bad
    got = collections.Counter((r.path, r.line_no, r.line) for r in landing.landing_json_lines(spark, root).collect())
    assert got == every


def test_landing_file_versions(spark, root):
    def complete(f):
        return sum(1 for x in _pieces(f["content"])[:-1] if (x[:-1] if x.endswith("\r") else x) != "")

    want = set()
    for p, vs in _listings(root).items():
        times = sorted(vs)
        last = vs[times[-1]]
        prev = complete(vs[times[-2]]) if len(times) > 1 else 0
        want.add((p, len(times), last["modification_time"].replace(tzinfo=None), last["length"], complete(last),
                  complete(last) - prev))
    got = {(r.path, r.versions, r.latest_time.replace(tzinfo=None), r.latest_length, r.latest_lines, r.new_lines)
           for r in landing.landing_file_versions(spark, root).collect()}
    assert got == want


def _stored(root):
    audit, groups = set(), collections.defaultdict(list)
    for r in pq.read_table(f"{root}/stored_documents.parquet").to_pylist():
        try:
            v = json.loads(r["document"])
        except ValueError:
            v = None
        if not isinstance(v, dict):
            audit.add((r["doc_key"], r["collection"], "not_object"))
            continue
        date = v.get("date_processed")
        if not isinstance(v.get("_key"), str) or v["_key"] != r["doc_key"]:
            audit.add((r["doc_key"], r["collection"], "key_mismatch"))
        elif not isinstance(v.get("processor"), str):
            audit.add((r["doc_key"], r["collection"], "no_processor"))
        else:
            ok = isinstance(date, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", date)
            if ok:
                try:
                    dt.datetime.strptime(date, "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    ok = False
            if not ok:
                audit.add((r["doc_key"], r["collection"], "no_date"))
        payload = model.canonical(model.numbers_as_float({a: b for a, b in v.items() if a not in STAMPS}))
        groups[(r["collection"], payload)].append((r["doc_key"], date if isinstance(date, str) else None))
    return audit, groups


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", list: "array"}.get(type(v), "object")


def test_field_inventory_by_hub(spark, root):
    inventory = collections.Counter()
    for (h, _, _), r in model.positions(pq.read_table(f"{root}/hub_messages.parquet").to_pylist()).items():
        if h not in ("aclog", "lad", "wad", "nw"):
            continue
        why, v = model.classify(r["body"], "array" if h == "nw" else "object")
        for doc in ([] if why else (v if h == "nw" else [v])):
            for k, x in doc.items():
                inventory[(h, k, _json_type(x))] += 1
    got = {(r.hub, r.field, r.json_type): r.documents for r in messages.field_inventory_by_hub(spark, root).collect()}
    assert got == dict(inventory)

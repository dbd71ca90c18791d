"""Growing log files on disk.  Their lines are made up for the tests."""

import json
import os
import tempfile

from lodestream.plans.landing_folder import LandingFolder


def put(folder, name, content, at):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    os.utime(path, (at, at))


def test_each_line_is_stored_once_while_files_grow_and_arrive(spark):
    folder, work = tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="work-")
    put(folder, "a/y=1/[x].json", b'\xef\xbb\xbf{"n":1}\r\n\n{"n":2,"_key":"own"}\n{"n":', 1_800_000_000)
    put(folder, "b.json", b"", 1_800_000_000)
    put(folder, "c.json.tmp", b'{"n":9}\n', 1_800_000_000)
    landing = LandingFolder(spark, folder, work, "growing_lines")
    assert landing.ingest(max_files=1) == 1 and landing.ingest() == 0  # the empty file counts for nothing
    keys = {(r.path, r.line_no): r["_key"] for r in landing.lines().collect()}
    assert set(keys) == {("a/y=1/[x].json", 1), ("a/y=1/[x].json", 3)}
    assert [tuple(r) for r in landing.bad_lines().collect()] == [("a/y=1/[x].json", 4, '{"n":', "malformed_json")]

    put(folder, "a/y=1/[x].json", b'\xef\xbb\xbf{"n":1}\r\n\n{"n":2,"_key":"own"}\n{"n":3}\n[4]', 1_800_000_100)
    put(folder, "d/e.json", b'{"n":5}', 1_700_000_000)
    again = LandingFolder(spark, folder, work, "growing_lines")
    assert again.ingest() == 2 and again.ingest() == 0
    rows = {(r.path, r.line_no): r for r in again.lines().collect()}
    assert again.lines().count() == len(rows) == 4
    assert {k: (r.first_run, json.loads(r.document)["n"]) for k, r in rows.items()} == {
        ("a/y=1/[x].json", 1): (1, 1), ("a/y=1/[x].json", 3): (1, 2), ("a/y=1/[x].json", 4): (2, 3), ("d/e.json", 1): (2, 5)}
    assert all(rows[k]["_key"] == v for k, v in keys.items()) and "_key" not in json.loads(rows["a/y=1/[x].json", 3].document)
    assert [tuple(r)[:3] for r in again.bad_lines().collect()] == [("a/y=1/[x].json", 5, "[4]")]


def test_the_folder_is_listed_once_for_all_batches(spark, monkeypatch):
    folder, work = tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="work-")
    for name in ("a.json", "b.json"):
        put(folder, name, b'{"n":1}\n', 1_800_000_000)
    asked, read = [], LandingFolder._read
    monkeypatch.setattr(LandingFolder, "_read", lambda self, where: asked.append(where) or read(self, where))
    assert LandingFolder(spark, folder, work, "listed_lines").ingest(max_files=1) == 2
    assert asked.count(folder) == 1 and len(asked) == 3

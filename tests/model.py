"""A plain-Python statement of the message rules, used to check the Spark jobs.

Everything here works row by row on Python values with the standard ``json``
module, sharing no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import re

WS = " \t\r\n"
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$")


def _no_constants(name):
    raise ValueError(f"non-standard JSON constant {name}")


def loads_exact(text: str):
    """Parse text holding exactly one JSON value; raise otherwise (no NaN, no BOM)."""
    s = text.strip(WS)
    if s == "" or s.startswith("\ufeff"):
        raise ValueError("empty or byte-order mark")
    return json.loads(s, parse_constant=_no_constants)


def classify(body: bytes | None, shape: str):
    """(reason, value) of a body for a declared shape; reason None when good."""
    if body is None:
        return "null_body", None
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    if shape == "raw":
        return None, text
    try:
        value = loads_exact(text)
    except ValueError:
        return "malformed_json", None
    if shape == "object" and not isinstance(value, dict):
        return "wrong_shape", None
    if shape == "array" and not (isinstance(value, list) and all(isinstance(e, dict) for e in value)):
        return "wrong_shape", None
    return None, value


def positions(rows):
    """Rows keyed by (hub, partition, sequence_number); copies collapse to one."""
    out = {}
    for r in rows:
        out.setdefault((r["hub"], r["partition"], r["sequence_number"]), r)
    return out


def iso_time(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    m = re.match(r"^(.*?)(\.\d+)?(Z|z|[+-]\d{2}:?\d{2}|[+-]\d{2})$", s)
    base, frac, zone = m.groups()
    frac = (frac or ".0")[1:7].ljust(6, "0")
    if zone in ("Z", "z"):
        zone = "+00:00"
    elif len(zone) == 3:
        zone += ":00"
    elif ":" not in zone:
        zone = zone[:3] + ":" + zone[3:]
    if len(base) == 16:
        base += ":00"
    t = dt.datetime.fromisoformat(base + "." + frac + zone)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def any_time(v):
    if isinstance(v, str):
        return iso_time(v)
    if isinstance(v, int) and not isinstance(v, bool):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
    return None


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?\d+", v):
        x = int(v)
        return x if -2**31 <= x < 2**31 else None
    return None


def as_str(v):
    return v if isinstance(v, str) else None


def as_keyword(v):
    """Keyword mapping: strings as they are, numbers and booleans as their JSON text."""
    if isinstance(v, str):
        return v
    if isinstance(v, (bool, int, float)):
        return json.dumps(v)
    return None


def canonical(value) -> str:
    """JSON text with sorted keys, for comparing parsed values."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def numbers_as_float(value):
    """Make 1 and 1.0 compare equal, as JSON numbers do."""
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, list):
        return [numbers_as_float(x) for x in value]
    return {k: numbers_as_float(x) for k, x in value.items()}


def same_json(a: str, b: str) -> bool:
    return numbers_as_float(json.loads(a)) == numbers_as_float(json.loads(b))

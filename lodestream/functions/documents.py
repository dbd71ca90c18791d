"""Document stamping and rendering as Column expressions.

A stored document is a JSON object with three provenance fields set at top
level: ``_key``, ``processor`` and ``date_processed``.  Keys are derived from
the source position, so a replayed or retried batch produces the same keys and
an idempotent write replaces rather than duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROCESSOR_LABEL = "Processed By Pyspark"
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Top-level fields a collection adds to a payload; dropped to recover the payload.
STAMP_FIELDS = ("_key", "_id", "_rev", "processor", "date_processed")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_key(*parts) -> Column:
    """Stable document key: SHA-256 over the '|'-joined source position parts.

    Every part must be non-null (``concat_ws`` would skip a null and let two
    positions collide), so callers pass columns the source never leaves null.
    """
    cols = [_col(p).cast("string") if not isinstance(p, str) else F.col(p).cast("string") for p in parts]
    return F.sha2(F.concat_ws("|", *cols), 256)


def random_key() -> Column:
    """Random UUIDv4 keys, for targets that accept duplicates on replay."""
    return F.expr("uuid()")


def processed_at(clock=None, fmt: str = DATE_FORMAT) -> Column:
    """Processing time rendered as text in the session zone (default: now)."""
    ts = F.current_timestamp() if clock is None else (
        F.lit(clock).cast("timestamp") if not isinstance(clock, Column) else clock)
    return F.date_format(ts, fmt)


def as_object_map(value) -> Column:
    """A VARIANT object as map<string,variant>; null for anything else."""
    return _col(value).try_cast("map<string,variant>")


def set_fields(value, fields: dict) -> Column:
    """Set top-level fields on a VARIANT object, replacing same-named ones.

    Names match case-sensitively and only at top level; every other field,
    JSON nulls included, is kept.  Returns map<string,variant>.
    """
    names = list(fields)
    kept = F.map_filter(as_object_map(value), lambda k, v: ~k.isin(*names))
    pairs = []
    for name, col in fields.items():
        pairs += [F.lit(name), _col(col).cast("variant") if not isinstance(col, str) else F.lit(col).cast("variant")]
    return F.map_concat(kept, F.create_map(*pairs))


def without_fields(value, names=STAMP_FIELDS) -> Column:
    """A VARIANT object minus the given top-level fields, as map<string,variant>."""
    return F.map_filter(as_object_map(value), lambda k, v: ~k.isin(*names))


def to_json_text(c) -> Column:
    """JSON text of a VARIANT or map<string,variant>.

    VARIANT objects keep their keys sorted, so equal values give equal text:
    the result doubles as a canonical form for comparing payloads.
    """
    return F.to_json(_col(c))


def stamp(value, key, clock=None, processor: str = PROCESSOR_LABEL) -> Column:
    """The stamped document as JSON text."""
    return to_json_text(set_fields(value, {
        "_key": _col(key),
        "processor": F.lit(processor),
        "date_processed": processed_at(clock),
    }))


def row_document(*cols) -> Column:
    """Turn typed columns into a JSON object keyed by column name, keeping nulls.

    Timestamps are written as ISO-8601 UTC with six fraction digits.
    """
    return F.to_json(
        F.struct(*cols),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )

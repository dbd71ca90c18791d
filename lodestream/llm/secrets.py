"""Secret scanning with Spark expressions only.

Known formats (assignments, access keys, long hexadecimal strings) are found by pattern.  Unknown ones are found by
their randomness: Shannon entropy over a window that slides along each candidate string, with a threshold for its
character class.  Known harmless forms (UUIDs, dates, URLs, numbers, plain words) are let through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, what starts a match, and the fewest characters: of group 2 for an assignment, else of the match.
ASSIGN = ("(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Candidate strings for the entropy scan, and the characters a window covers.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character above which a window counts as random, by the class of the candidate's characters.
HEX_BITS, ALNUM_BITS, BASE64_BITS = 3.0, 3.7, 3.9
#: A word in one case, capitalised or in camel case, maybe with a short number at its end; or a short number.
PART = "(?:(?:[a-z]++|[A-Z][a-z]++)(?:[A-Z][a-z]{2,}+)*+[0-9]{0,4}+|[A-Z]++[0-9]{0,4}+|[0-9]{1,4}+)"
#: Harmless strings: UUIDs, dates and times, plain numbers, and words, paths and names whose parts are set apart.
ALLOWED = ("^(?:[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
           f"|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T_0-9-]*|[0-9+/_=-]+|[+/_=-]*+(?:{PART}(?:[+/_=-]++|$))++)$")
#: Characters of a candidate that are scanned at once; neighbouring pieces overlap so that no window is missed.
PIECE = 512


def _found(text: Column, pattern: str, least: int, value: int | None = None) -> Column:
    """Array of (s, e, m): start, end and text of the leftmost matches that do not overlap, in code points.

    Each piece is what lies before a match, and the match; the last piece ends the text.  Positions follow from the
    pieces' lengths.  ``least`` is the fewest characters of the match, or of its group ``value``.  A text without
    the pattern is not cut up.
    """
    cut = F.lit(f"(?s)(.*?)({pattern}|\\z)")
    part = lambda group: F.regexp_extract_all(text, cut, F.lit(group))
    pieces = F.arrays_zip(part(1).alias("before"), part(2).alias("match"), part(2 + (value or 0)).alias("value"))

    def step(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["before"])
        end = start + F.length(p["match"])
        hit = F.array(F.struct(start.alias("s"), end.alias("e"), p["match"].alias("m")))
        return F.struct(end.alias("at"), F.when(F.length(p["value"]) >= least, F.concat(acc["hits"], hit))
                        .otherwise(acc["hits"]).alias("hits"))

    none = F.array().cast("array<struct<s:int,e:int,m:string>>")
    every = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("hits")), step, lambda acc: acc["hits"])
    return F.when(text.rlike(pattern), every).otherwise(none)


def _weight(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))


def random_part(s: Column, bits: Column, window: int = WINDOW) -> Column:
    """(first, end) of the windows of ``s`` whose entropy exceeds ``bits``; first is -1 if there is none.

    With n_c the count of character c, entropy is log2(w) - sum(n_c log2 n_c) / w.  As the window moves one
    character on, only the counts of the character that leaves and the one that enters change, and so does the sum.
    """
    count = lambda part, c: F.length(part) - F.length(F.replace(part, c, F.lit("")))
    piece = lambda part, at, n: F.substring(part, at, n)

    def step(acc: Column, i: Column) -> Column:
        # i: the 1-based position of the character that enters; the window before it starts at i - window.
        old = F.when(i > window, piece(s, i - window, F.lit(window))).otherwise(piece(s, F.lit(1), i - 1))
        leaves, enters = piece(old, F.lit(1), F.lit(1)), piece(s, i, F.lit(1))
        out = F.when(i > window, count(old, leaves)).otherwise(F.lit(0))
        rest = F.when(i > window, piece(old, F.lit(2), F.lit(window))).otherwise(old)
        held = count(rest, enters)
        total = acc["t"] - _weight(out) + _weight(out - 1) + _weight(held + 1) - _weight(held)
        hot = (i >= window) & (math.log2(window) - total / window > bits)
        return F.struct(total.alias("t"),
                        F.when(hot & (acc["s"] < 0), i - window).otherwise(acc["s"]).alias("s"),
                        F.when(hot, i).otherwise(acc["e"]).alias("e"))

    zero = F.struct(F.lit(0.0).alias("t"), F.lit(-1).alias("s"), F.lit(-1).alias("e"))
    return F.aggregate(F.sequence(F.lit(1), F.length(s)), zero, step,
                       lambda acc: F.struct(acc["s"].alias("s"), acc["e"].alias("e")))


def _random_spans(text: Column) -> Column:
    """Array of (s, e): the random stretch of each candidate string, per overlapping piece."""
    def pieces(c: Column) -> Column:
        bits = (F.when(c["m"].rlike("^[0-9a-fA-F]+$"), HEX_BITS).when(c["m"].rlike("^[A-Za-z0-9]+$"), ALNUM_BITS)
                .otherwise(BASE64_BITS))
        starts = F.sequence(F.lit(0), F.length(c["m"]) - WINDOW, F.lit(PIECE - WINDOW + 1))
        return F.transform(starts, lambda at: F.struct((c["s"] + at).alias("at"), bits.alias("bits"),
                                                       F.substring(c["m"], at + 1, F.lit(PIECE)).alias("part")))

    candidates = F.filter(_found(text, CANDIDATE, WINDOW), lambda c: ~c["m"].rlike(ALLOWED))
    scanned = F.transform(F.flatten(F.transform(candidates, pieces)),
                          lambda p: F.struct(p["at"].alias("at"), random_part(p["part"], p["bits"]).alias("hot")))
    return F.transform(F.filter(scanned, lambda x: x["hot"]["s"] >= 0), lambda x: F.struct(
        (x["at"] + x["hot"]["s"]).alias("s"), (x["at"] + x["hot"]["e"]).alias("e")))


def scan(docs: DataFrame) -> DataFrame:
    """Find secrets in every document.

    Needs doc_id and text; other columns are ignored.  Returns doc_id and ``found``: an array of
    (start, kind, end), ordered by start, then by kind as in KINDS; ends are exclusive and positions are code points.
    A null or empty text has no secrets.  Repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    labelled = lambda spans, kind: F.transform(spans, lambda x: F.struct(
        x["s"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), x["e"].alias("end")))
    spans = F.concat(labelled(_found(F.col("t"), ASSIGN, 8, value=1), "assign"), labelled(_found(F.col("t"), ACCESS, 16), "access"),
                     labelled(_found(F.col("t"), HEX, 32), "hex"), labelled(_random_spans(F.col("t")), "entropy"))
    return docs.select("doc_id", text.alias("t")).select("doc_id", F.array_sort(spans).alias("found"))


def joined(found: Column, base_only: bool = False) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    found = F.filter(found, lambda x: x["kind"] < KINDS.index("entropy")) if base_only else found
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


def n_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == KINDS.index(kind))).cast("long")

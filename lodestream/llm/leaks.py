"""Benchmark passages in documents, found even with other numbers, names and units.

Both sides are turned into templates: numbers, names and units become typed placeholders.  Windows of template words are
joined by hash, and matches along one passage are put together.  A passage counts as leaked if most of its windows are
there with their slots filled consistently: one value of the benchmark always stands for one value in the document.  A
capitalised word that begins a sentence may be a name or not, so windows with such a word are looked for in both readings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import common, runs

#: Words of a window, and the share of a passage's windows that a document must hold.
WORDS, SHARE = 5, 0.8
#: Units after a number.
UNITS = frozenset("mm cm m km in ft yd mi mg g kg oz lb ml l gal s sec min h hr hours minutes seconds days weeks months years "
                  "percent % $ usd eur dollars euros cents kb mb gb tb hz khz mhz ghz w kw kwh v a c f".split())
#: Bits of the filter that spares the join most windows which no benchmark passage has.  Its size is fixed.
FILTER_BITS = 22
#: Distinct words a task remembers at most.
REMEMBERED = 400_000

_number = re.compile(rb"[^\w]*[+-]?[0-9][0-9.,:/]*[^\w]*$")
_attached = re.compile(rb"([^\w]*[+-]?[0-9][0-9.,:/]*)(([a-zA-Z]+|[%$])[^\w]*)$")
_edges = re.compile(r"^[\W_]+|[\W_]+$")
_digits = b"0123456789"
PLAIN, NUMBER, UNIT, NAME = range(4)


class Templates:
    """Turns texts into hashes of template words; each distinct word is looked at once."""

    def __init__(self):
        self.index: dict[bytes, int] = {}
        self.table = [np.empty(0, t) for t in (np.int64, np.int8, bool, bool)]

    def _look(self, word: bytes) -> tuple[int, int, bool]:
        """(hash of the word without case and outer punctuation, what it may be, whether it ends a sentence)."""
        import xxhash

        if word.isalpha() and word.islower():  # most words
            return xxhash.xxh64_intdigest(word) >> 1, UNIT if word.decode() in UNITS else PLAIN, False
        text = word.decode("utf-8", "replace")
        core = text if text.isalnum() else _edges.sub("", text)
        lower = (core or text).lower()
        kind = PLAIN
        if len(word.translate(None, _digits)) < len(word) and _number.match(word):
            kind = NUMBER
        elif lower in UNITS:
            kind = UNIT
        elif len(core) > 1 and core[0].isupper() and core[1:].islower():
            kind = NAME
        value = xxhash.xxh64_intdigest(lower.encode("utf-8", "replace")) >> 1
        return value, kind, text.rstrip("\"')]»”’").endswith((".", "!", "?", ":"))

    def _add(self, words: set[bytes]) -> None:
        """A unit attached to its number is a word of its own, whose row comes next."""
        rows, first = [], len(self.table[0])
        for word in words:
            parts = _attached.match(word) if len(word.translate(None, _digits)) < len(word) else None
            split = parts is not None and parts[3].decode().lower() in UNITS
            self.index[word] = first + len(rows)
            rows.append((*self._look(parts[1] if split else word), split))
            if split:
                rows.append((*self._look(parts[2]), False))
        self.table = [np.r_[t, np.array(c, t.dtype)] for t, c in zip(self.table, zip(*rows))]

    def of(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(words of each text; template hash, value, and whether it may be a name too, of each word).

        The value is 0 unless the word fills a slot.
        """
        words = [w for t in texts for w in t]
        new = set(words) - self.index.keys()
        if len(self.index) + len(new) > REMEMBERED:
            self.index, self.table, new = {}, [t[:0] for t in self.table], set(words)
        if new:
            self._add(new)
        sizes = np.array([len(t) for t in texts], np.int64)
        if not words:
            return sizes, *(np.empty(0, np.int64),) * 2, np.empty(0, bool)
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        split = np.flatnonzero(self.table[3][at])
        sizes += np.bincount(np.repeat(np.arange(len(texts)), sizes)[split], minlength=len(texts))
        at = np.insert(at, split + 1, at[split] + 1)
        value, kind, ends, _ = (t[at] for t in self.table)
        begins = (np.cumsum(sizes) - sizes)[sizes > 0]
        follows, number = np.r_[True, ends[:-1]], np.r_[False, kind[:-1] == NUMBER]
        follows[begins], number[begins] = True, False
        slot = (kind == NUMBER) | ((kind == UNIT) & number) | ((kind == NAME) & ~follows)
        return sizes, np.where(slot, kind, value), np.where(slot, value, 0), (kind == NAME) & follows


def _hashes(windows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hashes of windows, given word by word; one without any plain word is known by the values in its slots."""
    bare = (windows <= NAME).all(axis=0)
    hashes = np.zeros(windows.shape[1], np.uint64)
    for codes, own in zip(windows, values):
        hashes = _mixed(hashes, np.where(bare, own, codes))
    return hashes


def _mixed(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hashes with one more template word each."""
    hashes = (hashes ^ codes.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def _readings(either: np.ndarray) -> list[int]:
    """All sets of places that are read as names in some window; ``either`` has a bit for each place that may be one."""
    found = {0}
    for most in np.unique(either).tolist():
        part = most
        while part:
            found.add(part)
            part = (part - 1) & most
    return sorted(found)


def template_windows(rows: DataFrame, words: int, bits: np.ndarray | None = None) -> DataFrame:
    """One row per window of each text and reading of it: (key, n, at, hash, values).

    ``rows`` has key and text (binary); n is the text's number of windows, ``at`` the window's place.  With ``bits``,
    windows whose place in that filter is empty are left out.  A window of numbers, names and units only has too little of its own
    to be told by, so it matches one with the same values only.  Texts shorter than a window have a single, shorter one.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for b in runs.small_batches(batches, 1):
            sizes, codes, values, names = templates.of([t.split() for t in b.column(1).to_pylist()])
            n = np.where(sizes < words, np.minimum(sizes, 1), sizes - words + 1)
            # Each text shorter than a window is filled up with zeros, and so is the end.
            room = np.where(sizes > 0, np.maximum(sizes, words), 0)
            begins = np.cumsum(room) - room
            place = np.arange(len(codes)) + np.repeat(begins - (np.cumsum(sizes) - sizes), sizes)
            size = int(room.sum())
            spread = np.zeros((3, size + words), np.int64)
            spread[:, place] = codes, values, names
            codes, values, names = spread
            row = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            first = begins[row] + at
            either, plain = np.zeros(size, np.int64), np.zeros(size, np.uint64)
            for i in range(words):
                either |= names[i:i + size] << i
                plain = _mixed(plain, codes[i:i + size])
            either = either[first]
            slots_only = np.r_[0, np.cumsum(codes > NAME)]
            bare = np.flatnonzero(slots_only[first + words] == slots_only[first])
            places = first[bare] + np.arange(words)[:, None]
            plain = plain[first]
            plain[bare] = _hashes(codes[places], values[places])
            opening = np.flatnonzero(either)
            for reading in _readings(either[opening]):
                if reading:
                    some = opening[(either[opening] & reading) == reading]
                    places = first[some] + np.arange(words)[:, None]
                    named = np.array([reading >> i & 1 for i in range(words)], bool)[:, None]
                    hashes = _hashes(np.where(named, NAME, codes[places]), np.where(named, codes[places], values[places]))
                else:
                    some, hashes = np.arange(len(row)), plain
                hashes = hashes.view(np.int64)
                if bits is not None:
                    hit = np.flatnonzero(bits[hashes & ((1 << FILTER_BITS) - 1)])
                    some, hashes = some[hit], hashes[hit]
                if not len(some):
                    continue
                slots = np.stack([(codes if reading >> i & 1 else values)[first[some] + i] for i in range(words)], axis=1)
                offsets = pa.array(np.arange(len(some) + 1, dtype=np.int32) * words)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(row[some])), pa.array(n[row[some]]), pa.array(at[some]), pa.array(hashes),
                     pa.ListArray.from_arrays(offsets, pa.array(slots.ravel()))], names=["key", "n", "at", "hash", "values"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, n bigint, at bigint, hash bigint, values array<bigint>")


def consistent(windows: list | None) -> list[int] | None:
    """The places of windows whose slots all hold the value that stands for the benchmark's value in most windows."""
    if windows is None:
        return None
    pairs = Counter((a, b) for _, a, b in {(w.item_at, a, b) for w in windows for a, b in zip(w.item_values, w["values"]) if a})
    best: dict[int, tuple[int, bool, int]] = {}
    for (a, b), n in pairs.items():
        best[a] = max(best.get(a, (0, False, 0)), (n, a == b, b))
    return [w.item_at for w in windows if all(not a or best[a][2] == b for a, b in zip(w.item_values, w["values"]))]


def leaked_passages(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, share: float = SHARE) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored.  Returns one row for each
    document and passage: doc_id, digest, item_id, matched (the share of the passage's windows found), changed (whether
    numbers, names or units differ).  Documents without a passage have no row.  Null and empty texts match nothing, and
    repeated rows give one result.
    """
    item = benchmark.select(F.struct("item_id").alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    items = common.saved(template_windows(item.distinct(), words))
    buckets = items.select(F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("b")).distinct()
    parts = buckets.groupBy((F.col("b") / 32768).cast("int").alias("part")).agg(
        F.bitmap_construct_agg((F.col("b") % 32768)).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 32768 * 32768, np.uint8)
    for r in parts:
        bits[r.part * 32768:(r.part + 1) * 32768] = np.unpackbits(np.frombuffer(r.bits, np.uint8), bitorder="little")
    key = F.struct("doc_id", common.text_digest(F.col("text")).alias("digest"))
    text = docs.select(key.alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = template_windows(text, words, bits)
    items = items.select(F.col("key.item_id").alias("item_id"), F.col("n").alias("of"), F.col("at").alias("item_at"), "hash",
                         F.col("values").alias("item_values"))
    # Matches along one passage lie equally far from its beginning.
    runs = (found.join(items, "hash").groupBy("key", "item_id", "of", (F.col("at") - F.col("item_at")).alias("start"))
            .agg(F.collect_set(F.struct("item_at", "item_values", "values")).alias("windows")))
    slots = F.flatten(F.transform("windows", lambda w: F.arrays_zip(w["item_values"].alias("item"), w["values"].alias("doc"))))
    runs = runs.withColumn("slots", F.array_distinct(F.filter(slots, lambda s: s["item"] != 0)))
    one_to_one = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["item"])))
    runs = runs.withColumn("some", F.udf(lambda windows: consistent(windows), "array<bigint>")(F.when(~one_to_one, F.col("windows"))))
    runs = runs.select("key", "item_id", "of", F.coalesce("some", F.col("windows.item_at")).alias("places"),
                       F.exists("slots", lambda s: s["item"] != s["doc"]).alias("changed")).filter(F.size("places") > 0)
    whole = runs.groupBy("key", "item_id", "of").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("there"), F.min("changed").alias("changed"))
    return whole.filter(F.col("there") >= share * F.col("of")).select(
        "key.doc_id", "key.digest", "item_id", (F.col("there") / F.col("of")).alias("matched"), "changed")

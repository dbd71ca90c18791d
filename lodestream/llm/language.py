"""Language identification by cross-parsing.

For each language, a suffix automaton holds every substring of a sample of its text.  A new text is cut greedily into the
longest phrases that occur in that sample.  Text in the same language needs few phrases, and the language that needs
the fewest, allowing for the size of its sample, wins.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import runs

#: Documents a language's sample is taken from at most, and characters from each.
DOCUMENTS, PART = 60, 400
#: Texts are parsed in lanes of so many characters, all lanes in step.
LANE = 256
#: Codes of a text's end, of what is no letter, and of letters that a sample doesn't have; its own letters follow.
END, SPACE, FOREIGN = 0, 1, 2
UNKNOWN = "und"


def automaton(text: list[int]) -> list[dict[int, int]]:
    """The transitions of the suffix automaton of a sequence; state 0 is its root."""
    edges, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(edges)
        edges.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(edges)
                edges.append(dict(edges[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return edges


def packed(edges: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transitions in one array, whatever the number of letters: (owner, next, first).

    Each state has a place of its own, and its edge for code c lies c further on.  ``owner`` tells whose edge lies there,
    and ``next`` the place of the state it leads to.  ``first`` has the next place for each code after a new start.
    """
    room = 1 << (3 * sum(map(len, edges)) + width).bit_length()
    owner, taken, place, at = [-1] * (room + width), bytearray(room), [0] * len(edges), 0
    # States with many edges go first, while there is room; the odd step comes by every place.
    for state in sorted(range(len(edges)), key=lambda i: -len(edges[i])):
        codes = list(edges[state])
        while taken[at] or any(owner[at + c] >= 0 for c in codes):
            at = (at + 40503) & (room - 1)
        taken[at], place[state] = 1, at
        for c in codes:
            owner[at + c] = at
    to = np.zeros(room + width, np.int32)
    for state, out in enumerate(edges):
        for c, other in out.items():
            to[place[state] + c] = place[other]
    first = np.full(width, place[0], np.int32)
    for c, other in edges[0].items():
        first[c] = place[other]
    return np.array(owner, np.int32), to, first


class Languages:
    """Parses texts against one sample per language."""

    def __init__(self, samples: dict[str, str]):
        self.samples, self.tables = dict(sorted(samples.items())), None

    def _prepare(self) -> None:
        letters = sorted({c.lower() for s in self.samples.values() for c in set(s) if c.isalpha()})
        code = {c: FOREIGN + 1 + i for i, c in enumerate(letters)}
        self.code = np.array([code.get(c.lower(), FOREIGN) if c.isalpha() else SPACE for c in map(chr, range(sys.maxunicode + 1))], np.int32)
        self.tables = {}
        for name, sample in self.samples.items():
            codes = self.codes(sample)
            used = np.unique(codes[codes > FOREIGN])
            own = np.full(FOREIGN + 1 + len(letters), FOREIGN, np.int32)
            own[:FOREIGN] = np.arange(FOREIGN)
            own[used] = FOREIGN + 1 + np.arange(len(used))
            table = packed(automaton(own[codes].tolist()), FOREIGN + 1 + len(used))
            self.tables[name] = (own, *table, np.log2(len(sample) + 2))

    def codes(self, text: str) -> np.ndarray:
        codes = self.code[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
        keep = np.ones(len(codes), bool)
        keep[1:] = (codes[1:] != SPACE) | (codes[:-1] != SPACE)  # runs of other characters count as one space
        return codes[keep]

    def bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(letters of each text, bits per character of each text and language)."""
        if self.tables is None:
            self._prepare()
        codes = [self.codes(t) for t in texts]
        sizes = np.array([len(c) for c in codes], np.int64)
        lanes = np.maximum(-(-sizes // LANE), 1)
        firsts = np.r_[0, np.cumsum(lanes)]
        grid = np.zeros(firsts[-1] * LANE, np.int32)
        for c, at in zip(codes, (firsts[:-1] * LANE).tolist()):
            grid[at:at + len(c)] = c
        letters = np.array([np.count_nonzero(c > SPACE) for c in codes], np.int64)
        steps = np.ascontiguousarray(grid.reshape(-1, LANE).T)
        out = np.empty((len(texts), len(self.tables)))
        ended = np.count_nonzero(steps == END, axis=0)
        for k, (own, owner, to, first, weight) in enumerate(self.tables.values()):
            state = np.full(firsts[-1], first[END], np.int32)
            # A lane's first phrase counts too, and the steps after its text's end don't.
            phrases = 1 - ended
            for c in own.take(steps):
                at = state + c
                new = owner.take(at) != state
                phrases += new
                state = np.where(new, first.take(c), to.take(at))
            out[:, k] = np.add.reduceat(phrases, firsts[:-1]) * weight / np.maximum(sizes, 1)
        return letters, out

    def guess(self, texts: list[str]) -> list[tuple[str, float]]:
        if not self.samples or not texts:
            return [(UNKNOWN, 0.0)] * len(texts)
        letters, bits = self.bits(texts)
        names, best = list(self.samples), bits.argmin(axis=1)
        lead = np.exp2(8 * (bits.min(axis=1)[:, None] - bits)).sum(axis=1)
        return [(names[b], 1 / s) if n else (UNKNOWN, 0.0) for n, b, s in zip(letters.tolist(), best.tolist(), lead.tolist())]


def fit(docs: DataFrame, held_out, documents: int = DOCUMENTS, part: int = PART) -> Languages:
    """Take a sample of each language in ``lang``, outside the test fold."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    start = F.pmod(F.xxhash64(F.lit(2), "doc_id"), F.greatest(F.length("text") - part, F.lit(1))).cast("int") + 1
    known = known.select("lang", F.xxhash64("doc_id").alias("h"), F.substring("text", start, F.lit(part)).alias("part"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("h", "part"))
    samples: dict[str, list[str]] = {}
    for r in known.withColumn("n", turn).filter(F.col("n") <= documents).orderBy("lang", "n").collect():
        samples.setdefault(r.lang, []).append(r.part)
    return Languages({k: "\n".join(v) for k, v in samples.items()})


def guess(text: Column, languages: Languages) -> Column:
    """Struct (lang, score) for each text.  Texts that are null or have no letter are "und" with score 0."""
    def of(texts: pd.Series) -> pd.DataFrame:
        found = [g for begin, end in runs.parts(texts.str.len().to_numpy()) for g in languages.guess(texts.iloc[begin:end].tolist())]
        return pd.DataFrame(found, columns=["lang", "score"])

    return F.pandas_udf(of, "lang string, score double")(F.coalesce(text, F.lit("")))

"""How the tokens of two vocabularies overlap in the same texts.

Every token points to the token of the other vocabulary that covers its last byte, the farthest right of those it
overlaps.  A token that ends where this one does points to itself.  Doubling these pointers for all tokens at once leads
each to the last token of its group: the shortest stretch that both vocabularies cut off.

Both vocabularies cut a text before a space that follows anything but white space, so a text is a row of pieces
encoded alike wherever they stand.  A task encodes and aligns each distinct piece of a run of texts once.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from . import common, runs
from .byte_tokens import ByteTokens

#: Unicode white space; the vocabularies join a space to it, so no piece ends before such a space.
SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f")
PIECE = re.compile(f"(?s:.)[^ ]*(?:(?<=[{SPACES}]) [^ ]*)*")
#: Bytes of text whose distinct pieces are encoded together.
RUN = 4_000_000
#: Pieces that the second vocabulary reads as one text; it slows down on long ones.
TOGETHER = 50
#: Linked pairs whose counts are sent to every task at most, the commonest first; rarer ones are joined.
SENT = 2_000_000
#: Distinct pairs a task holds before it passes their counts on.
HELD = 2_000_000


def successors(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Each token's pointer, A tokens first.  The ends are byte positions, and the last of both is the same."""
    b_over, a_over = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    own = len(a_ends) + np.arange(len(b_ends))
    return np.concatenate([len(a_ends) + b_over, np.where(a_ends[a_over] > b_ends, a_over, own)])


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each A token's and each B token's group, from 0."""
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    to = successors(a_ends, b_ends)
    while True:
        further = to[to]
        if np.array_equal(further, to):
            break
        to = further
    last = to[len(a_ends):] == len(a_ends) + np.arange(len(b_ends))
    number = (np.cumsum(last) - 1)[to - len(a_ends)]
    return number[:len(a_ends)], number[len(a_ends):]


class Pieces:
    """The distinct pieces of some texts, and their tokens, groups and links."""

    def __init__(self, aligner: Aligner, texts: list[str]):
        split = [PIECE.findall(" " + t) if t else [] for t in texts]
        every = dict.fromkeys(itertools.chain.from_iterable(split))
        loose = [p for p in every if p[-1] in SPACES]  # what follows would change how these are cut
        every = [*(p for p in every if p[-1] not in SPACES), *loose]
        number = dict(zip(every, range(len(every)))).__getitem__
        self.of = [np.fromiter(map(number, pieces), np.int64, len(pieces)) for pieces in split]
        self.n, joined = len(every), len(every) - len(loose)
        parts = aligner.encode_joined(every[:joined]), aligner.encode_each(every[joined:])
        self.a, self.b, differs = (np.concatenate([x[i] for x in parts]) for i in (0, 2, 4))
        self.a_piece, self.b_piece = (np.concatenate([parts[0][i], joined + parts[1][i]]) for i in (1, 3))
        # A text with a piece that a vocabulary changes has no tokens at all.
        self.of = [o if len(o) and not (differs.any() and differs[o].any()) else o[:0] for o in self.of]
        self.names = aligner.names
        a_ends, b_ends = np.cumsum(aligner.a_size[self.a]), np.cumsum(aligner.b_size[self.b])
        self.a_group, self.b_group = groups(a_ends, b_ends)
        ends = np.union1d(a_ends, b_ends)  # between two cuts lies the overlap of one pair
        a_at = np.searchsorted(a_ends, ends)
        self.link_piece = self.a_piece[a_at]
        self.links = (self.a[a_at] << 32) | self.b[np.searchsorted(b_ends, ends)]

    def count(self, of: np.ndarray) -> np.ndarray:
        """How many of the items that lie in these pieces each piece has."""
        return np.bincount(of, minlength=self.n)

    def total(self, values: np.ndarray) -> list[int]:
        """The sum over each text's pieces."""
        return [int(values[o].sum()) for o in self.of]

    def shown(self) -> list[str]:
        """Each text's groups, like ``a1,a2|b1;a3|b2,b3``: the ids of both vocabularies in order."""
        if not self.n:
            return [""] * len(self.of)
        n = self.a_group[-1] + 1 if len(self.a) else 0
        a_in, b_in = np.bincount(self.a_group, minlength=n), np.bincount(self.b_group, minlength=n)
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + (np.cumsum(b_in) - b_in)[self.a_group]] = np.arange(len(self.a))
        order[np.arange(len(self.b)) + np.cumsum(a_in)[self.b_group]] = len(self.a) + np.arange(len(self.b))
        marks = np.zeros(len(order), np.int64)  # a comma, or what ends a group's A and B tokens
        marks[np.cumsum(a_in) - 1], marks[len(self.a) + np.cumsum(b_in) - 1] = 1, 2
        words = list(map(self.names.__getitem__, (3 * np.concatenate([self.a, self.b]) + marks)[order].tolist()))
        stops = np.cumsum(self.count(self.a_piece) + self.count(self.b_piece)).tolist()
        texts = ["".join(words[i:j]) for i, j in zip([0, *stops], stops)]
        return ["".join(map(texts.__getitem__, o.tolist()))[:-1] for o in self.of]


class Aligner:
    """Two vocabularies: ``a`` reads a space and the text, and ``b`` reads the text and adds that space itself."""

    none = np.zeros(0, np.int64)

    def __init__(self, a: ByteTokens, b: SentencePieceProcessor):
        self.first, self.second, self.space = a, b, [b.piece_to_id("▁")]
        names = [b.id_to_piece(i) for i in range(b.vocab_size())]
        if any(re.search(r"[^\s▁]▁", n) for n in names):
            raise ValueError("the second vocabulary has tokens that go on after a space")
        self.b_bytes = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.names = [f"{i}{mark}" for i in range(max(len(a.bytes), len(names))) for mark in ",|;"]
        self.a_size, self.b_size = (np.array(list(map(len, x)), np.int64) for x in (a.bytes, self.b_bytes))

    def encode_each(self, pieces: list[str]) -> tuple[np.ndarray, ...]:
        """Both vocabularies' ids, each with its piece's number, and whether a piece differs from its tokens' bytes."""
        a = [self.first.encode(p).tolist() for p in pieces]
        b = self.second.encode([p[1:] for p in pieces], num_threads=1) if pieces else []
        b = [self.space if p == " " else x for p, x in zip(pieces, b)]  # an empty text gets no space
        differs = np.array([any(b"".join(map(of.__getitem__, x)) != p.encode() for of, x in ((self.first.bytes, x), (self.b_bytes, y)))
                            for p, x, y in zip(pieces, a, b)], bool)
        out = []
        for ids in (a, b):
            ids = [x if same else [] for x, same in zip(ids, ~differs)]
            out += [np.array([i for x in ids for i in x], np.int64), np.repeat(np.arange(len(ids)), [len(x) for x in ids])]
        return *out, differs

    def encode_joined(self, pieces: list[str]) -> tuple[np.ndarray, ...]:
        """The same for pieces that don't end in white space, which both vocabularies also cut where they are joined."""
        text = "".join(pieces)
        data, out = text.encode(), []
        stops = np.cumsum([len(p) if p.isascii() else len(p.encode()) for p in pieces])
        some = ["".join(pieces[i:i + TOGETHER])[1:] for i in range(0, len(pieces), TOGETHER)]
        second = np.fromiter(itertools.chain.from_iterable(self.second.encode(some, num_threads=1) if some else []), np.int64)
        first = self.first.encode(text).astype(np.int64)
        for ids, sizes, names in ((first, self.a_size, self.first.bytes), (second, self.b_size, self.b_bytes)):
            if b"".join(map(names.__getitem__, ids.tolist())) != data:
                return self.encode_each(pieces)
            out += [ids, np.searchsorted(stops, np.cumsum(sizes[ids]))]
        return *out, np.zeros(len(pieces), bool)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def link_counts(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """(pair, n): how many links of all texts hold each pair of ids, packed as a * 2^32 + b."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in runs.small_batches(batches, 1, RUN):
            pieces = Pieces(aligner, batch.column(1).to_pylist())
            uses = pieces.count(np.concatenate([*pieces.of, aligner.none]))
            pairs, at = np.unique(np.concatenate([pairs, pieces.links]), return_inverse=True)
            old, times = times, np.zeros(len(pairs), np.int64)
            np.add.at(times, at, np.concatenate([old, uses[pieces.link_piece]]))
            if len(pairs) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])
                pairs, times = aligner.none, aligner.none
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "n"])

    counts = _texts(docs).mapInArrow(count, "pair bigint, n bigint").filter("n > 0")
    return counts.groupBy("pair").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, aligner: Aligner, shown: Callable[[Column], Column] = lambda groups: groups,
          sent: int = SENT) -> DataFrame:
    """Align both vocabularies' tokens of every text, and tell how common their links are in all texts.

    Needs the columns doc_id and text; others are ignored.  Returns one row per document: doc_id, n_a, n_b (tokens),
    n_groups, n_links (overlapping pairs), n_best (links that no other token of A beats for their token of B), count_sum
    (how often each link's pair occurs in all texts, added up) and groups, like ``a1,a2|b1;a3|b2,b3``.  ``shown`` may turn
    the groups into something shorter before rows are joined.  Null and empty texts and those that a vocabulary doesn't give
    back byte by byte have no tokens: zeros and ''.  Repeated rows count each time, and texts of any length are read whole.
    """
    pairs = common.saved(link_counts(docs, aligner))
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    best = F.broadcast(pairs.groupBy(b.alias("b")).agg(F.max("n").alias("most")))  # as many rows as B has tokens at most
    pairs = pairs.join(best, b == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("best"))
    least = common.least_count(pairs, sent)
    known = pairs.filter(F.col("n") >= least).toArrow()
    order = np.argsort(known["pair"].to_numpy())
    keys, counts, bests = (known[c].to_numpy()[order] for c in ("pair", "n", "best"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs.small_batches(batches, 1, RUN):
            pieces = Pieces(aligner, batch.column(1).to_pylist())
            at = np.minimum(np.searchsorted(keys, pieces.links), max(len(keys) - 1, 0))
            found = keys[at] == pieces.links if len(keys) else np.zeros(len(pieces.links), bool)
            sums = []
            for values in (bests, counts):
                of_piece = np.zeros(pieces.n, np.int64)
                np.add.at(of_piece, pieces.link_piece[found], values[at[found]])
                sums.append(pieces.total(of_piece))
            rare: list = [None] * len(pieces.of)
            if not found.all():
                by_piece = np.split(pieces.links[~found], np.cumsum(pieces.count(pieces.link_piece[~found]))[:-1])
                rare = [np.concatenate([*(by_piece[i] for i in o.tolist()), aligner.none]) for o in pieces.of]
            last = np.flatnonzero(np.diff(pieces.b_group, append=-1))  # of each group
            items = (pieces.a_piece, pieces.b_piece, pieces.b_piece[last], pieces.link_piece)
            numbers = [pieces.total(pieces.count(of)) for of in items]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (*numbers, *sums)), pa.array(pieces.shown(), pa.string()),
                 pa.array(rare, pa.list_(pa.int64()))],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = _texts(docs).mapInArrow(read, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                                         "count_sum bigint, groups string, rare array<bigint>")
    rows = rows.withColumn("groups", shown(F.col("groups")))
    if least == 1:
        return rows.drop("rare")
    rows = common.saved(rows.withColumn("row", F.monotonically_increasing_id()))
    links = rows.select("row", F.explode("rare").alias("pair")).join(pairs.filter(F.col("n") < least), "pair")
    more = links.groupBy("row").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more_sum"))
    return rows.join(more, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"), "groups")

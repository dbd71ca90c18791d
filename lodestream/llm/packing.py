"""Packing documents into training sequences of one length.

A document longer than a window is first cut into full windows.  What remains is placed by best-fit decreasing: the
longest piece first, each into the open window that it leaves the least room in.  A segment tree over the amounts of
room finds that window.  Windows that still have room are then filled up from the emptiest one, so a document is cut
only where no whole piece fits.

A task packs its own documents, a pool of bounded size at a time, and hands the tokens of its last unfilled window on to
the next pool.  Its last tokens become sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_tokens import ByteTokens

#: Tokens of a training sequence, and the id that ends a document.
WINDOW, END = 2048, 1
#: Tokens that a task packs at a time, beside those of one document.
POOL = 2_000_000


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """Place pieces, given longest first, each into the fullest window with room for it: the pieces of each window.

    The leaves of the segment tree are the amounts of room from 0 to ``window``; a node says whether a window below it is open.
    """
    leaves = 1 << window.bit_length()
    tree, rooms, windows = bytearray(2 * leaves), [[] for _ in range(window + 1)], []
    for piece, length in enumerate(lengths):
        node = leaves + length
        while node > 1 and not tree[node]:  # up to the first node at or right of this room with an open window
            while node & 1:
                node >>= 1
            node += node > 0
        if node > 1:
            while node < leaves:
                node = 2 * node + (not tree[2 * node])
            room = node - leaves
            at = rooms[room].pop()
            while node and not rooms[room] and not (node < leaves and (tree[2 * node] or tree[2 * node + 1])):
                tree[node] = 0
                node >>= 1
        else:
            room, at = window, len(windows)
            windows.append([])
        windows[at].append(piece)
        room -= length
        if room:
            rooms[room].append(at)
            node = leaves + room
            while node and not tree[node]:
                tree[node] = 1
                node >>= 1
    return windows


class Packer:
    """Packs the documents of one task.  A piece is (document, start, ids); a document is (doc_id, number of tokens)."""

    def __init__(self, window: int, first: int):
        self.window, self.sequence = window, first
        self.left: list[tuple] = []
        self.out: list[tuple] = []

    def give(self, pieces: list[tuple]) -> None:
        at = 0
        for (doc_id, tokens), start, ids in pieces:
            self.out.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), tokens, self.sequence, at))
            at += len(ids)
        self.sequence += 1

    def pack(self, docs: list[tuple]) -> None:
        pieces, self.left = self.left, []
        for doc, ids in docs:
            whole = len(ids) - len(ids) % self.window
            for start in range(0, whole, self.window):
                self.give([(doc, start, ids[start:start + self.window])])
            if whole < len(ids):
                pieces.append((doc, whole, ids[whole:]))
        pieces.sort(key=lambda p: -len(p[2]))
        windows = [[pieces[i] for i in w] for w in best_fit([len(p[2]) for p in pieces], self.window)]
        rooms = [self.window - sum(len(p[2]) for p in w) for w in windows]
        order = sorted(range(len(windows)), key=rooms.__getitem__)
        last = len(order) - 1
        for i, at in enumerate(order):
            while rooms[at] and i < last:
                doc, start, ids = windows[order[last]].pop()
                room = rooms[at]
                windows[at].append((doc, start, ids[:room]))
                rooms[at] -= min(room, len(ids))
                if len(ids) > room:
                    windows[order[last]].append((doc, start + room, ids[room:]))
                last -= not windows[order[last]]
            if i > last:
                break
            if sum(len(p[2]) for p in windows[at]) == self.window:
                self.give(windows[at])
            else:
                self.left = windows[at]

    def end(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, the longest first."""
        rest = sum(len(p[2]) for p in self.left)
        while rest:
            room, some = 1 << (rest.bit_length() - 1), []
            rest -= room
            while room:
                doc, start, ids = self.left.pop(0)
                some.append((doc, start, ids[:room]))
                if len(ids) > room:
                    self.left.insert(0, (doc, start + room, ids[room:]))
                room -= len(some[-1][2])
            self.give(some)


def pack(docs: DataFrame, tokens: ByteTokens, window: int = WINDOW, end: int = END, pool: int = POOL) -> DataFrame:
    """Pack the token ids of all texts, each followed by ``end``, into sequences of at most ``window`` tokens.

    Needs the columns doc_id and text; others are ignored.  Returns one row per piece of a document: doc_id, start (tokens
    of the document before it), length, ids (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset
    (its place in the sequence).  Every token lies in one piece.  A sequence is full or its length is a power of two.
    A null or empty text has the end id alone.  Rows with equal ids or texts are packed each by itself, and very long
    texts whole.  An empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, held, size, batch = Packer(window, TaskContext.get().partitionId() << 36), [], 0, None

        def flush() -> Iterator[pa.RecordBatch]:
            if packer.out:
                types = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packer.out), types)],
                                                 names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                packer.out = []

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokens.encode(text.as_py()), np.uint32(end))
                held.append(((doc_id, len(ids)), ids))
                size += len(ids)
                if size >= pool:
                    packer.pack(held)
                    held, size = [], 0
                    yield from flush()
        packer.pack(held)
        packer.end()
        yield from flush()

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")

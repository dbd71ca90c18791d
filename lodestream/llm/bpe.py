"""Byte-pair encoding and decoding with a public vocabulary file.

A word's merges are chosen by a segment tree.  Its leaves are the ranks of neighbouring symbols, its root is the lowest
rank and, among equals, the leftmost.  A merge changes three leaves, and the tree is mended along their paths to the
root, so a word of n symbols takes n log n steps however long it is.  The trees of many words grow side by side in
arrays.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import runs

#: Words whose ids a task remembers at most; beyond that it forgets all and begins anew.
REMEMBERED = 600_000
#: Leaves of the trees that grow together; their arrays fit in a processor's cache.
LEAVES = 1 << 14
#: Letters are numbered by their byte, those at the end of a word 256 higher.  This one stands for none.
NO_LETTER = 512


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it is printable Latin-1, else the next one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    out, following = [], 256
    for b in range(256):
        out.append(chr(b if b in plain else following))
        following += b not in plain
    return out


class Vocabulary:
    """A vocabulary of words with an end mark, as the tokenizers library stores it in JSON.

    Text is put in NFC and lower case and cut by the file's pattern; white space is dropped.  Strings of special tokens
    are single tokens wherever they stand.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        ids, end = file["model"]["vocab"], file["model"]["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.names = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for name, i in [*ids.items(), *self.special.items()]:
            self.names[i] = name
        letters = byte_letters()
        self.symbols = np.array([ids[c] for c in letters] + [ids[c + end] for c in letters] + [-1], np.int64)
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.first = self._ranks(self.symbols[:, None], self.symbols)
        split = next(p["pattern"]["Regex"] for p in file["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.cut = regex.compile(split.replace("\\s", "\\p{White_Space}"))
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; that of no merge if it has none or a side is missing (-1)."""
        pair = (left << 32) | right
        i = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[i] == pair, self.ranks[i], len(self.merged))

    def merge(self, letters: np.ndarray) -> np.ndarray:
        """Merge the letters of each row until no pair has a rank; gaps in the result are -1.

        A row's width is a power of two.  Rows lie one after the other in flat arrays.  A row's last symbol has the end
        mark, and no merge begins with such a symbol, so neighbours in two rows never merge.
        """
        n, width = letters.shape
        bits, never = width.bit_length() - 1, len(self.merged) * width
        ranks = np.full((n, width), len(self.merged))
        ranks[:, :-1] = self.first[letters[:, :-1], letters[:, 1:]]
        tree = [(ranks * width + np.arange(width)).ravel()]
        while len(tree[-1]) > n:
            tree.append(np.minimum(tree[-1][::2], tree[-1][1::2]))
        symbols = np.append(self.symbols[letters], -1)
        after, before = np.arange(1, n * width + 2), np.arange(-1, n * width)
        root = tree[-1]
        rows = np.flatnonzero(root < never)
        while len(rows):
            best = root[rows]
            at = rows * width + (best & (width - 1))
            gone = after[at]
            following, previous = after[gone], before[at]
            symbols[at] = merged = self.merged[best >> bits]
            symbols[gone] = -1
            after[at], before[following] = following, at
            changed = np.concatenate([at, previous])
            ranks = self._ranks(np.concatenate([merged, symbols[previous]]), np.concatenate([symbols[following], merged]))
            tree[0][gone] = never
            tree[0][changed] = ranks * width + (changed & (width - 1))
            path = np.concatenate([changed, gone])
            for low, high in zip(tree, tree[1:]):
                path >>= 1
                high[path] = np.minimum(low[2 * path], low[2 * path + 1])
            rows = rows[root[rows] < never]
        return symbols[:-1].reshape(n, width)

    def encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece of text, as little-endian 32-bit integers."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        out: dict[str, bytes] = {}
        for width in np.unique(widths).tolist():
            group = np.flatnonzero(widths == width)
            some = max(LEAVES // width, 1)
            for part in (group[i:i + some] for i in range(0, len(group), some)):
                length, places = sizes[part], part.tolist()
                letters = np.full((len(part), width), NO_LETTER)
                letters[np.arange(width) < length[:, None]] = np.frombuffer(b"".join([data[i] for i in places]), np.uint8)
                letters[np.arange(len(part)), length - 1] += 256
                symbols = self.merge(letters)
                kept = symbols >= 0
                ids, stops = symbols[kept].astype("<u4").tobytes(), (np.cumsum(kept.sum(axis=1)) * 4).tolist()
                for i, a, b in zip(places, [0, *stops], stops):
                    out[pieces[i]] = ids[a:b]
        return out

    def _words(self, text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() has another form for a final sigma
        text = text.lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to split(), but not to the vocabulary's pattern
            return [w for w in regex.split(r"\p{White_Space}+", text) if w]
        return text.split()

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each distinct word: text in lower case and NFC without white space."""
        plain = [w for w in words if w.isascii() and w.isalpha()]
        mixed = {w: self.cut.findall(w) for w in set(words).difference(plain)}
        ids = self.encode_pieces([*plain, *{p for x in mixed.values() for p in x}.difference(plain)])
        return {w: ids[w] for w in plain} | {w: b"".join(map(ids.__getitem__, x)) for w, x in mixed.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        return [ids for begin, end in runs.parts(sizes) for ids in self._encode(texts[begin:end])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        split = []
        for t in texts:
            parts = self.apart.split(t) if self.apart and any(s in t for s in self.special) else [t]
            split.append([p if p in self.special else self._words(p) for p in parts])
        every = [p for parts in split for p in parts if isinstance(p, list)]
        new = set().union(*every).difference(self.known)
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {}
                new = set().union(*every)
            self.known.update(self.encode_words(new))
        of = self.known.__getitem__
        special = {s: i.to_bytes(4, "little") for s, i in self.special.items()}
        return [b"".join(special[p] if isinstance(p, str) else b"".join(map(of, p)) for p in parts) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode every text, and decode it again: doc_id, ids (little-endian unsigned 32-bit integers) and decoded.

    Needs the columns doc_id and text; others are ignored.  Null counts as empty, and an empty text has no ids.  Repeated
    rows are encoded each by itself, and texts of any length whole.  An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in runs.small_batches(batches, 1):
            ids = vocabulary.encode(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary()), pa.array(map(vocabulary.decode, ids), pa.string())],
                                             names=["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id {kind}, ids binary, decoded string")

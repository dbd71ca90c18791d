"""Text quality by a convolutional network over bytes.

Learned filters slide over the UTF-8 bytes of the whole text.  Each filter's strongest answer is kept for every chunk of
bytes; chunks overlap by half.  A hidden layer reads each chunk, and its mean and its maximum over all chunks give one
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import samples

#: Bytes a filter covers (even), filters, hidden units, and positions in half a chunk.
TAPS, FILTERS, HIDDEN, HALF = 6, 16, 16, 128
#: Labelled documents to learn from at most, and chunks of each that are looked at.
EXAMPLES, CHUNKS = 4000, 8
#: Bytes that are convolved at once.
BLOCK = 1 << 16


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class ByteNetwork:
    """The network's weights; ``fit`` learns them and ``score`` applies them to a text."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        self.p = {"taps": r.normal(0, 0.3, (TAPS, 256, FILTERS)), "bias": np.zeros(FILTERS),
                  "w1": r.normal(0, 0.4, (FILTERS, HIDDEN)), "b1": np.zeros(HIDDEN),
                  "w2": r.normal(0, 0.2, 2 * HIDDEN), "b2": np.zeros(1)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}
        self.pairs = None

    def fit(self, chunks: np.ndarray, doc: np.ndarray, label: np.ndarray, rounds: int = 14, seed: int = 7) -> None:
        """chunks: (n, 2 * HALF + TAPS - 1) bytes; doc: the document of each, in order; label: of each document."""
        r = np.random.default_rng(seed)
        starts = np.searchsorted(doc, np.arange(len(label) + 1))
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        step = 0
        for epoch in range(rounds):
            order = r.permutation(len(label))
            for i in range(0, len(order), 64):
                some = order[i:i + 64]
                rows = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in some])
                sizes = starts[some + 1] - starts[some]
                grads = self._gradients(chunks[rows], sizes, label[some])
                step += 1
                rate = 0.01 * (1 - epoch / rounds) + 0.0005
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)

    def _gradients(self, x: np.ndarray, sizes: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        p, n, width = self.p, len(x), 2 * HALF
        answers = p["taps"][0][x[:, :width]]
        for k in range(1, TAPS):
            answers += p["taps"][k][x[:, k:k + width]]
        where = answers.argmax(axis=1)
        best = np.take_along_axis(answers, where[:, None], axis=1)[:, 0] + p["bias"]
        hidden = best @ p["w1"] + p["b1"]
        active = np.maximum(hidden, 0)
        firsts = np.r_[0, np.cumsum(sizes)[:-1]]
        of = np.repeat(np.arange(len(sizes)), sizes)
        top = np.maximum.reduceat(active, firsts)
        both = np.hstack([np.add.reduceat(active, firsts) / sizes[:, None], top])
        miss = (_sigmoid(both @ p["w2"] + p["b2"]) - label) / len(label)
        back = miss[:, None] * p["w2"]
        d_active = back[of, :HIDDEN] / sizes[of, None] + back[of, HIDDEN:] * (active == top[of])
        d_hidden = d_active * (hidden > 0)
        d_best = d_hidden @ p["w1"].T
        d_taps, columns = np.zeros_like(p["taps"]), np.broadcast_to(np.arange(FILTERS), where.shape)
        for k in range(TAPS):
            np.add.at(d_taps[k], (np.take_along_axis(x, where + k, axis=1), columns), d_best)
        return {"taps": d_taps, "bias": d_best.sum(0), "w1": best.T @ d_hidden, "b1": d_hidden.sum(0),
                "w2": both.T @ miss + 1e-4 * p["w2"], "b2": np.array([miss.sum()])}

    def prepare(self) -> None:
        """Sum the filters' answers for each pair of bytes, so that scoring looks up pairs."""
        t = self.p["taps"]
        self.pairs = [(t[k][:, None, :] + t[k + 1][None, :, :]).reshape(65536, FILTERS) for k in range(0, TAPS, 2)]

    def score(self, text: bytes) -> float:
        p, halves = self.p, []
        size = max(-(-len(text) // HALF), 2) * HALF
        data = np.frombuffer(text.ljust(size + TAPS, b"\0"), np.uint8)
        for at in range(0, size, BLOCK):
            n = min(BLOCK, size - at)
            x = data[at:at + n + TAPS].astype(np.uint16)
            pair = (x[:-1] << 8) | x[1:]
            answers = self.pairs[0][pair[:n]]
            for k in range(1, TAPS // 2):
                answers += self.pairs[k][pair[2 * k:2 * k + n]]
            halves.append(answers.reshape(-1, HALF, FILTERS).max(axis=1))
        halves = np.concatenate(halves)
        best = np.maximum(halves[:-1], halves[1:]) + p["bias"]
        active = np.maximum(best @ p["w1"] + p["b1"], 0)
        return float(_sigmoid(np.r_[active.mean(0), active.max(0)] @ p["w2"] + p["b2"][0]))


def _pieces(text: str, most: int) -> list[bytes]:
    """Up to ``most`` chunks spread evenly over a text."""
    width, data = 2 * HALF, text.encode("utf-8", "replace")
    last = max(-(-len(data) // HALF) - 2, 0)
    at = np.unique(np.linspace(0, last, most).astype(int)) * HALF
    return [data[a:a + width + TAPS - 1].ljust(width + TAPS - 1, b"\0") for a in at.tolist()]


def fit(docs: DataFrame, labels: DataFrame, held_out, column: str = "quality", examples: int = EXAMPLES) -> ByteNetwork | None:
    """Learn from at most ``examples`` labelled documents outside the test fold; None without any."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b.label, "chunks": [_pieces(t, CHUNKS) for t in b.text]})

    rows = samples.labelled(docs, labels, column, held_out, examples).mapInPandas(cut, "label int, chunks array<binary>").collect()
    if not rows:
        return None
    # Rows arrive in no fixed order; sorting them makes the fit repeatable.
    rows = sorted((r.label, b"".join(map(bytes, r.chunks)), len(r.chunks)) for r in rows)
    width = 2 * HALF + TAPS - 1
    chunks = np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(-1, width)
    model = ByteNetwork()
    model.fit(chunks, np.repeat(np.arange(len(rows)), [r[2] for r in rows]), np.array([r[0] for r in rows], np.float32))
    model.prepare()
    return model


def score(text: Column, model: ByteNetwork | None) -> Column:
    """Probability that a text is good.  Null counts as empty; 0.5 for every text if no label was there to learn from."""
    if model is None:
        return F.lit(0.5)

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score((t or "").encode("utf-8", "replace")) for t in texts], dtype="float64")

    return F.pandas_udf(of, "double")(F.coalesce(text, F.lit("")))

"""A small causal self-attention model over subword token ids, written and trained in numpy."""

from __future__ import annotations

import numpy as np

#: Inputs of a context window, and how many of them the window before has scored already.
WINDOW, CONTEXT = 32, 8
#: Size of queries, keys and values, and windows that are learned from and scored at once.
WIDTH, BATCH, SCORED = 16, 64, 256
#: Groups of ids, and places in a group.  All but the last place of a group hold one id each.
SIDE = 32
#: Bytes of freed memory that a process should keep for its next arrays.
KEPT = 1 << 24


class Ids:
    """The place of every id: group ``place % SIDE``, position ``place // SIDE`` within it.

    The commonest ids have a place of their own.  Each group's last place holds many rare ids, and ``share`` is the log of
    an id's part in its place, by its count.  The id after the vocabulary's last one begins and ends each text.
    """

    def __init__(self, counts: np.ndarray):
        own, order = SIDE * (SIDE - 1), np.argsort(-counts, kind="stable")
        turn = np.arange(len(counts))
        self.edge = len(counts) - 1
        self.place = np.empty(len(counts), np.uint16)
        self.place[order] = np.where(turn < own, turn, own + turn % SIDE)
        self.mass = np.bincount(self.place, counts + 1.0, SIDE * SIDE) + 1e-9
        self.share = np.log((counts + 1.0) / self.mass[self.place])


class Attention:
    """Predicts each next id from those before it in the window: first its group, then its place in the group.

    A position's query, key, value and direct answer depend on its id; attention also depends on how far back a key is.
    Scores are natural logarithms, and the probabilities of all ids add up to one.
    """

    def __init__(self, mass: np.ndarray, seed: int = 5):
        r = np.random.default_rng(seed)
        table = lambda *shape: r.normal(0, 0.3, shape)
        places = mass.reshape(SIDE, SIDE).T  # group, place
        self.p = {"q": table(SIDE * SIDE, WIDTH), "k": table(SIDE * SIDE, WIDTH), "v": table(SIDE * SIDE, WIDTH),
                  "r": table(SIDE * SIDE, WIDTH), "far": np.zeros(WINDOW),
                  "group": table(WIDTH, SIDE) / 3, "group_base": np.log(places.sum(axis=1) / places.sum()),
                  "place": table(SIDE, WIDTH, SIDE) / 3, "place_base": np.log(places / places.sum(axis=1, keepdims=True))}
        self.all = self.weights().astype(np.float32)
        self.mean, self.square, self.slope = (np.zeros_like(self.all) for _ in range(3))
        ends = np.cumsum([v.size for v in self.p.values()])[:-1]
        # Weights and their gradients by name are parts of the arrays that hold them all.
        self.p, self.d = ({k: part.reshape(v.shape) for (k, v), part in zip(self.p.items(), np.split(a, ends))} for a in (self.all, self.slope))
        self.steps = 0
        self.back = np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW))
        self.later = np.where(self.back < 0, np.float32(-1e9), np.float32(0))
        self.back = np.maximum(self.back, 0)
        # Gradients are added up by input two at a time, as complex numbers; these are the pairs' places for each input.
        self.pairs = np.arange(SIDE * SIDE * WIDTH // 2).reshape(SIDE * SIDE, WIDTH // 2)

    def _hidden(self, x: np.ndarray, since: int = 0) -> tuple[np.ndarray, ...]:
        """Masked attention from each position after the first ``since`` of a batch of windows.

        Gives queries, keys, values, weights, the weights' sums, what is attended to, and the result.
        """
        p = self.p
        q, r = (p["q"] * np.float32(WIDTH ** -0.5)).take(x[:, since:], axis=0), p["r"].take(x[:, since:], axis=0)
        k, v = p["k"].take(x, axis=0), p["v"].take(x, axis=0)
        weights = q @ _turned(k)
        weights += (p["far"][self.back] + self.later)[since:]
        np.exp(_bounded(weights), out=weights)
        attended, sums = weights @ v, _sums(weights, WIDTH)
        attended /= sums
        r += attended
        return q, k, v, weights, sums, attended, r

    def _answers(self, hidden: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, ...]:
        """Answers for every group, then for every place in the target's group; the weights used, and where each group's rows end.

        Rows must be in order of their targets' groups, and end with a one for what is answered without any input.
        """
        p, ends = self.p, [0, *np.cumsum(np.bincount(y % SIDE, minlength=SIDE)).tolist()]
        tables, out = np.empty((SIDE, WIDTH + 1, 2 * SIDE), hidden.dtype), np.empty((len(y), 2 * SIDE), hidden.dtype)
        tables[:, :-1, :SIDE], tables[:, -1, :SIDE], tables[:, :-1, SIDE:], tables[:, -1, SIDE:] = p["group"], p["group_base"], p["place"], p["place_base"]
        for table, a, b in zip(tables, ends, ends[1:]):
            if a < b:
                np.matmul(hidden[a:b], table, out=out[a:b])
        _bounded(out.reshape(-1, SIDE))
        return out, tables, ends

    def _gained(self, x: np.ndarray, y: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Log probability of each counted target."""
        since = int(counted.any(axis=0).argmax())  # what comes before is only attended to
        at, y = np.flatnonzero(counted[:, since:]), y[counted]
        order = _by_group(y)
        y = y[order]
        answers = self._answers(_with_one(self._hidden(x, since)[-1], at[order]), y)[0]
        right = answers.ravel()[_targets(y)].sum(axis=0)
        sums = _sums(np.exp(answers, out=answers).reshape(-1, SIDE)).reshape(-1, 2)
        out = np.empty(len(y), np.float32)
        out[order] = right - np.log(sums[:, 0] * sums[:, 1])
        return out

    def fit(self, texts: list[np.ndarray], edge: int, rate: float) -> None:
        """Learn from every window of these texts, in random order.  Further calls carry on from there."""
        x, y, counted = windows(texts, edge, 0)
        order, g = np.random.default_rng(self.steps).permutation(len(x)), self.slope
        for at in range(0, len(order), BATCH):
            some = order[at:at + BATCH]
            self.steps += 1
            self._gradients(x[some], y[some], counted[some])
            # Means are kept as sums with falling weights: ten times the mean gradient, a hundred times the mean square.
            self.mean *= np.float32(0.9)
            self.mean += g
            g *= g
            self.square *= np.float32(0.99)
            self.square += g
            unit = (0.01 / (1 - 0.99 ** self.steps)) ** 0.5
            np.sqrt(self.square, out=g)
            g += np.float32(1e-5 / unit)
            np.divide(self.mean, g, out=g)
            g *= np.float32(rate * 0.1 / (1 - 0.9 ** self.steps) / unit)
            self.all -= g

    def _gradients(self, x: np.ndarray, y: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the counted targets' mean loss, which the next call overwrites."""
        d = self.d
        q, k, v, weights, sums, attended, hidden = self._hidden(x)
        order, part = _by_group(y.ravel()), counted.ravel() / np.float32(counted.sum())
        h, y, part = _with_one(hidden, order), y.ravel()[order], part[order]
        miss, tables, ends = self._answers(h, y)
        halves = np.exp(miss, out=miss).reshape(-1, SIDE)
        halves *= np.repeat(part, 2)[:, None] / _sums(halves)
        for right in _targets(y):
            miss.reshape(-1)[right] -= part
        d_h, d_tables, back = np.empty((len(y), WIDTH), h.dtype), np.zeros_like(tables), _turned(tables[:, :-1])
        for g, (a, b) in enumerate(zip(ends, ends[1:])):
            if a < b:
                np.matmul(miss[a:b], back[g], out=d_h[a:b])
                np.matmul(h[a:b].T, miss[a:b], out=d_tables[g])
        d_group = d_tables[..., :SIDE].sum(axis=0)
        d["group"][:], d["group_base"][:], d["place"][:], d["place_base"][:] = d_group[:-1], d_group[-1], d_tables[:, :-1, SIDE:], d_tables[:, -1, SIDE:]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        d_hidden = d_h.take(back, axis=0).reshape(v.shape)
        shared = d_hidden / sums
        d_scores = shared @ _turned(v)
        d_scores -= _sums(shared * attended, WINDOW)
        d_scores *= weights
        pairs, at = np.result_type(v, np.complex64), self.pairs.take(x.ravel(), axis=0).ravel()
        for name, by_input in (("q", d_scores @ k), ("k", d_scores.transpose(0, 2, 1) @ q), ("v", weights.transpose(0, 2, 1) @ shared), ("r", d_hidden)):
            total = np.zeros(self.pairs.size, pairs)
            np.add.at(total, at, by_input.ravel().view(pairs))
            d[name][:] = total.view(v.dtype).reshape(-1, WIDTH)
        d["q"] *= np.float32(WIDTH ** -0.5)
        d["far"][:] = np.bincount(self.back.ravel(), d_scores.sum(axis=0).ravel(), WINDOW)  # later keys have no weight
        return d

    def score(self, texts: list[np.ndarray], edge: int) -> np.ndarray:
        """Log probability of every place of every text, each text's end included, one text after the other."""
        x, y, counted = windows(texts, edge)
        out = np.empty(x.shape, np.float32)
        order = np.argsort(counted[:, 0], kind="stable")  # windows that begin a text count from their first place
        for some in np.split(order, range(SCORED, len(order), SCORED)):
            gained = np.zeros((len(some), WINDOW), np.float32)
            if len(some):
                gained[counted[some]] = self._gained(x[some], y[some], counted[some])
            out[some] = gained
        return out[counted]

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def take(self, weights: np.ndarray) -> None:
        """Set all weights from one array, as ``weights`` gives it."""
        self.all[:] = weights


def _sums(x: np.ndarray, width: int = 1) -> np.ndarray:
    """Sums over the last axis, which stays with this length: every place of a row holds its sum."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], width), x.dtype)).reshape(*x.shape[:-1], width)


def _with_one(hidden: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """These rows of all positions' results, with a one at each end."""
    return np.concatenate([hidden.reshape(-1, WIDTH).take(rows, axis=0), np.ones((len(rows), 1), hidden.dtype)], axis=1)


def _turned(x: np.ndarray) -> np.ndarray:
    """The last two axes exchanged, in memory too: products of small matrices are several times as fast then."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


def _bounded(x: np.ndarray) -> np.ndarray:
    """Shift each row, in place, if exponentials of some number in ``x`` could be too large; their shares stay the same."""
    if x.size and x.max() > 40:
        x -= x.max(axis=-1, keepdims=True)
    return x


def _by_group(y: np.ndarray) -> np.ndarray:
    return np.argsort((y % SIDE).astype(np.uint8), kind="stable")


def _targets(y: np.ndarray) -> np.ndarray:
    """Where the answers for each target's group, and for its place there, lie in an array of all answers."""
    at = np.arange(0, len(y) * 2 * SIDE, 2 * SIDE)
    return np.stack([at + y % SIDE, at + SIDE + y // SIDE])


def windows(texts: list[np.ndarray], edge: int, context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into windows that overlap by ``context``: inputs, targets, and which positions count.

    ``edge`` stands before and after each text.  Every place of a text, and its end, counts in exactly one window.
    """
    # Having freed a large array, the C library keeps memory of that size; else each step would get all its pages anew.
    np.empty(KEPT, np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    n = np.maximum(-(-(sizes - context) // (WINDOW - context)), 1)
    one = np.full(1, edge, np.uint16)
    flat = np.concatenate([x for t in texts for x in (one, t)] + [np.full(WINDOW + 1, edge, np.uint16)])
    text = np.repeat(np.arange(len(texts)), n)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    at = turn[:, None] * (WINDOW - context) + np.arange(WINDOW)
    place = np.minimum((np.cumsum(sizes) - sizes)[text][:, None] + at, len(flat) - 2)
    counted = (at < sizes[text][:, None]) & ((turn[:, None] == 0) | (np.arange(WINDOW) >= context))
    # What follows a text's last place is the edge that begins the next text, which is also its own end.
    return flat[place], flat[place + 1], counted

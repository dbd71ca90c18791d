"""How likely texts are under models learned from the corpus.

Two scores: a plain one from the counts of whole words, and one from a self-attention model over the words' subword token
ids.  Counts and weights are learned from the whole text of every document outside the test fold.  The attention model is
trained where the text lies: in each round every task learns from its part of the documents, and the next round starts from
the mean of all tasks' weights.  So training grows with the corpus, and what reaches the driver doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import common, runs
from .attention import Attention, Ids
from .byte_tokens import ByteTokens

#: Words that make up at least one in so many of all are sent to every task; there can't be more of them than that.
COMMON = 200_000
#: Distinct words a task holds before it passes their counts on or forgets their ids.
HELD = 500_000
#: Bytes of text that are cut into words at once; each distinct word among them is looked at once.
READ = 4_000_000
#: Rounds of training, each over its own documents; step size of the first; tasks that add up the weights of all others.
ROUNDS, RATE, SUMS = 4, 0.01, 8
#: Tokens that a task should read in a round, so that it gets somewhere before weights are averaged.
TASK = 4_000_000
#: Steps that a task makes in a round at least; it goes over its texts again if they are too few for that.
STEPS = 200


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of these texts, one text after the other, and how many each text has.

    Words are the bytes between ASCII white space, with ASCII letters in lower case.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.view(pa.string())))
    words, text = lists.flatten().view(pa.binary()), pc.list_parent_indices(lists).to_numpy()
    full = pc.greater(pc.binary_length(words), 0)  # white space around a text leaves empty ones
    return words.filter(full), np.bincount(text[full.to_numpy(zero_copy_only=False)], minlength=len(texts))


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def added_up() -> pa.Table:
            sums = pa.concat_tables(held).group_by("word", use_threads=False).aggregate([("n", "sum")])
            return pa.table([sums["word"], sums["n_sum"]], names=["word", "n"])

        for b in runs.small_batches(batches, 0, READ):
            held.append(pa.table(cut_words(b.column(0))[0].value_counts().flatten(), names=["word", "n"]))
            rows += len(held[-1])
            if rows > 2 * HELD:
                held = [added_up()]
                rows = len(held[0])
                if rows > HELD:
                    yield from held[0].to_batches()
                    held, rows = [], 0
        if held:
            yield from added_up().to_batches()

    parts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(count, "word binary, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def encoded(words: list[bytes], tokens: ByteTokens, kind: str) -> list[bytes]:
    """Ids of each word after a space, as numbers of the numpy type ``kind``."""
    # A space before a word begins a token, so one call can encode many words.
    text = (b" " + b" ".join(words)).decode("utf-8", "replace")
    flat, width = tokens.encode(text), np.dtype(kind).itemsize
    ends = np.cumsum(np.fromiter(map(len, tokens.bytes), np.int64)[flat])
    wanted = np.cumsum(np.fromiter(map(len, words), np.int64) + 1)
    last = np.minimum(np.searchsorted(ends, wanted), len(ends) - 1)
    if ends[-1] != wanted[-1] or (ends[last] != wanted).any():  # broken characters, or other white space that joined a space
        return [tokens.encode(" " + w.decode("utf-8", "replace")).astype(kind).tobytes() for w in words]
    data, cuts = flat.astype(kind).tobytes(), ((last + 1) * width).tolist()
    return [data[a:b] for a, b in zip([0, *cuts], cuts)]


def token_counts(ids: DataFrame, size: int, kind: str) -> np.ndarray:
    """Occurrences of each of ``size`` token ids in the column ``ids``, which holds numbers of the numpy type ``kind``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for b in runs.small_batches(batches, 0):
            total += np.bincount(np.frombuffer(b"".join(b.column(0).to_pylist()), kind), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "n"])

    out = np.zeros(size, np.int64)
    for r in ids.select("ids").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")).collect():
        out[r.token] = r.n
    return out


def trained(rows: DataFrame, places: Ids, kind: str) -> Attention:
    """An attention model that has learned from every context window of every text in ``rows`` (row.id, ids).

    Its ``steps`` are those of all tasks together.
    """
    model, edge = Attention(places.mass), int(places.place[places.edge])
    tasks = max(int(places.mass.sum() / ROUNDS / TASK), 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for b in batches:
            for times, weights in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                n, total = n + times, total + np.frombuffer(weights) * times
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([(total / n).tobytes()], pa.binary())], names=["n", "weights"])

    for turn in range(ROUNDS):
        start, rate = model.weights(), RATE * (1 - turn / (ROUNDS + 0.5))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = Attention(places.mass)
            own.take(start)
            few = []
            for b in runs.small_batches(batches, 0):
                texts = [places.place[np.frombuffer(t, kind)] for t in b.column(0).to_pylist()]
                own.fit(texts, edge, rate)
                few = few + texts if own.steps < STEPS else []
            while few and own.steps < STEPS:
                own.fit(few, edge, rate)
            if own.steps:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.steps]), pa.array([own.weights().astype(np.float64).tobytes()], pa.binary())], names=["n", "weights"])

        some = rows.filter(F.pmod(F.xxhash64("row.id"), F.lit(ROUNDS)) == turn).select("ids")
        parts = some.coalesce(tasks).mapInArrow(learn, "n bigint, weights binary").repartition(SUMS).mapInArrow(add, "n bigint, weights binary").collect()
        if parts:
            model.steps += sum(r.n for r in parts)
            model.take(np.average([np.frombuffer(r.weights) for r in parts], axis=0, weights=[r.n for r in parts]))
    return model


def score(docs: DataFrame, held_out, tokens: ByteTokens) -> DataFrame:
    """Score every document under both models.

    Needs doc_id and text; other columns are ignored.  ``held_out`` gives, for a doc_id column, the documents not to
    learn from.  Returns one row per input row, repeated rows too: doc_id, held_out, n_tokens (words and one end), n_known
    (those seen in training), train_tokens, base_score and score (log10 probabilities).  Null texts count as empty: one
    end.  A text of any length is scored whole.
    """
    docs = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("test"))
    train = docs.filter(~F.col("test"))
    counts = common.saved(word_counts(train))
    train_texts = train.count()
    seen = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    n_train, distinct = (seen.n or 0) + train_texts, seen.v + bool(train_texts)
    often = counts.filter(F.col("n") * COMMON >= n_train).collect() if n_train else []
    # The last place is for all other words.
    often, logs = pa.array([bytes(r.word) for r in often], pa.binary()), np.array([*(np.log10(r.n + 1) for r in often), 0.0])
    end, size = float(np.log10(train_texts + 1)), len(tokens.bytes)
    kind = "<u2" if size <= 1 << 16 else "<u4"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids = pa.array([], pa.binary()), pa.array([], pa.binary())
        for b in runs.small_batches(batches, 1, READ):
            words, sizes = cut_words(b.column(1))
            coded = words.dictionary_encode()
            distinct, text = coded.dictionary, np.repeat(np.arange(len(sizes)), sizes)
            at = pc.fill_null(pc.index_in(distinct, value_set=known), -1).to_numpy().copy()
            if len(known) + np.count_nonzero(at < 0) > HELD:
                known, ids, at = known[:0], ids[:0], np.full(len(distinct), -1)
            new = at < 0
            if new.any():
                at[new] = len(known) + np.arange(np.count_nonzero(new))
                new = distinct.filter(pa.array(new))
                known = pa.concat_arrays([known, new])
                ids = pa.concat_arrays([ids, pa.array(encoded(new.to_numpy(zero_copy_only=False).tolist(), tokens, kind), pa.binary())])
            place = pc.fill_null(pc.index_in(distinct, value_set=often), len(often)).take(coded.indices).to_numpy()
            rare = place == len(often)
            # The ids of all words in a row are those of all texts in a row, with fewer cuts.
            flat = ids.take(pa.array(at).take(coded.indices))
            cuts = np.r_[0, np.cumsum(pc.binary_length(flat).to_numpy())][np.r_[0, np.cumsum(sizes)]].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(sizes + 1), pa.array(np.bincount(text, logs[place], len(sizes)) + end),
                 pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.bincount(text[rare], minlength=len(sizes)))].astype(np.int32), words.filter(pa.array(rare))),
                 pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(cuts), flat.buffers()[2]])],
                names=["row", "tokens", "often", "rare", "ids"])

    rows = docs.withColumn("row", F.struct(F.monotonically_increasing_id().alias("id"), "doc_id", "test"))
    row = f"row {rows.schema['row'].dataType.simpleString()}"
    rows = rows.select("row", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = common.saved(rows.mapInArrow(read, f"{row}, tokens bigint, often double, rare array<binary>, ids binary"))
    learned = rows.filter(~F.col("row.test"))
    places = Ids(np.r_[token_counts(learned, size, kind), train_texts])
    model, edge = trained(learned, places, kind), int(places.place[places.edge])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in runs.small_batches(batches, 4):
            ids = [np.frombuffer(t, kind) for t in b.column(4).to_pylist()]
            gained = model.score([places.place[i] for i in ids], edge)
            gained = gained + places.share[np.concatenate([x for i in ids for x in (i, [places.edge])]).astype(np.int64)]
            sizes = np.array([len(i) + 1 for i in ids])
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:4], pa.array(np.add.reduceat(gained, np.cumsum(sizes) - sizes) / np.log(10))],
                names=["row", "tokens", "often", "rare", "score"])

    asked = rows.select(F.col("row.id").alias("of"), F.explode("rare").alias("word"))
    found = asked.join(counts, "word").groupBy("of").agg(F.sum(F.log10(F.col("n") + 1)).alias("sum"), F.count(F.lit(1)).alias("found"))
    scored = rows.select("row", "tokens", "often", F.size("rare").alias("rare"), "ids").mapInArrow(
        judge, f"{row}, tokens bigint, often double, rare int, score double")
    unit = float(np.log10(n_train + distinct + 1))
    return scored.join(found, F.col("row.id") == F.col("of"), "left").select(
        F.col("row.doc_id").alias("doc_id"), F.col("row.test").alias("held_out"), F.col("tokens").alias("n_tokens"),
        (F.col("tokens") - int(not train_texts) - F.col("rare") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("often") + F.coalesce("sum", F.lit(0.0)) - F.col("tokens") * unit).alias("base_score"), "score")

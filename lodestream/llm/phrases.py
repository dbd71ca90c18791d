"""Phrases whose words occur together far more often than by chance.

Frequent phrases are found shard by shard.  A phrase that the corpus holds often enough must, in at least one of so many
shards, reach that share of the support.  Every shard is mined completely, and the phrases frequent in any of them are
the candidates, whose occurrences everywhere are then added up.  Both happen in one shuffle, as each task passes on a
phrase's count once, marked with its shard.

In that shuffle a phrase is one number, made of its words' numbers.  Words too rare for any frequent phrase have none.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import common, runs

#: Every end of a piece of text becomes a full stop, and a tab a space.
MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")
#: Bits of a word's number, of which a phrase has three; commonest words come first.
BITS = 20
#: Shards of the corpus.
SHARDS = 4
#: Distinct words, and occurrences of phrases, that a task holds before it passes their counts on.
WORDS, PHRASES = 300_000, 2_000_000


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, ASCII letters in lower case, with ``.`` between pieces."""
    return text.lower().translate(MARKS).replace(b".", b" . ").split()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n): how often each word occurs in each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter] = defaultdict(Counter)

        def give() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, words in held.items() for word, n in words.items() if word != b"."]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                              names=["lang", "phrase", "n"])

        for b in runs.small_batches(batches, 1):
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                held[lang].update(words_of(text))
            if sum(map(len, held.values())) > WORDS:
                yield give()
        yield give()

    return _texts(docs).mapInArrow(count, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _numbers(codes: np.ndarray) -> np.ndarray:
    """The phrases of two and three words in a row of word numbers; 0 stands between pieces."""
    two = (codes[:-1] << 2 * BITS) | (codes[1:] << BITS)
    two[(codes[:-1] <= 0) | (codes[1:] <= 0)] = 0
    three = np.where((two[:-1] > 0) & (codes[2:] > 0), two[:-1] | codes[2:], 0)
    return np.concatenate([two[two > 0], three[three > 0]])


def _local_counts(docs: DataFrame, known: dict[str, dict[bytes, int]], complete: bool, shards: int) -> DataFrame:
    """(number, lang, phrase, shard, n): phrases of known words by number, others by language and text.

    If ``known`` has every word that a frequent phrase can have, the others are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % shards
        held, size, others = [], 0, Counter()

        def give() -> Iterator[pa.RecordBatch]:
            numbers, times = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.int64),) * 2
            none = pa.nulls(len(numbers), pa.string())
            parts = [[pa.array(numbers), none, none, pa.array(times)]]
            if others:
                langs, phrases = zip(*others)
                parts.append([pa.nulls(len(others), pa.int64()), pa.array(langs, pa.string()), pa.array(phrases, pa.string()),
                              pa.array(list(others.values()), pa.int64())])
            for number, lang, phrase, n in parts:
                at = pa.array(np.full(len(n), shard, np.int32))
                yield pa.RecordBatch.from_arrays([number, lang, phrase, at, n], names=["number", "lang", "phrase", "shard", "n"])

        for b in runs.small_batches(batches, 1):
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                words = words_of(text)
                codes = np.fromiter(map(known.get(lang, {}).get, words, repeat(0 if complete else -1)), np.int64, len(words))
                if len(codes) < 2:
                    continue
                held.append(_numbers(codes))
                size += len(held[-1])
                if not complete:
                    parted = np.array([w == b"." for w in words])
                    for length in (2, 3):
                        spans = np.lib.stride_tricks.sliding_window_view(np.arange(len(words)), min(length, len(words)))
                        for at in spans[(codes[spans] < 0).any(axis=1) & ~parted[spans].any(axis=1), 0].tolist():
                            others[lang, b" ".join(words[at:at + length])] += 1
            if size + len(others) > PHRASES:
                yield from give()
                held, size = [], 0
                others.clear()
        yield from give()

    return _texts(docs).mapInArrow(count, "number bigint, lang string, phrase string, shard int, n bigint")


def frequent_phrases(docs: DataFrame, words: DataFrame, support: int, most_known: int, shards: int = SHARDS) -> DataFrame:
    """(lang, phrase, n) of all phrases of two or three words that occur ``support`` times or more in a language."""
    least = common.least_count(words, most_known)
    rows = words.filter(F.col("n") >= least).orderBy(F.desc("n")).select("lang", F.col("phrase").cast("binary")).toArrow()
    names, known = list(zip(rows["lang"].to_pylist(), rows["phrase"].to_pylist())), defaultdict(dict)
    for i, (lang, word) in enumerate(names):
        known[lang][word] = i + 1
    counts = _local_counts(docs, dict(known), least == 1, shards)
    # Frequent somewhere: the count in one shard, times the number of shards, reaches the support.
    local = [F.coalesce(F.sum(F.when(F.col("shard") == i, F.col("n"))), F.lit(0)) for i in range(shards)]
    # Tasks have added up their own rows already; dealing them out first spares Spark from trying that again.
    found = counts.repartition("number", "lang", "phrase").groupBy("number", "lang", "phrase").agg(F.greatest(*local, F.lit(0)).alias("local"), F.sum("n").alias("n"))
    found = found.filter((F.col("local") * shards >= support) & (F.col("n") >= support))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = (1 << BITS) - 1
        for b in batches:
            out = []
            for number, lang, phrase in zip(*(b.column(i).to_pylist() for i in range(3))):
                if number is not None:
                    places = [p for p in (number >> 2 * BITS, number >> BITS & low, number & low) if p]
                    lang, phrase = names[places[0] - 1][0], b" ".join(names[p - 1][1] for p in places)
                out.append((lang, phrase))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.string()) for i in (0, 1)] + [b.column(3)],
                                             names=["lang", "phrase", "n"])

    return found.select("number", "lang", "phrase", "n").mapInArrow(spell, "lang string, phrase string, n bigint")


def _exact(column: str):
    return F.col(column).cast("decimal(15,0)")


def collocations(docs: DataFrame, support: int = 10, most: int = 2000, covered: int = 50,
                 most_known: int = (1 << BITS) - 1) -> DataFrame:
    """The best phrases of two or three words of each language.

    Needs the columns text and lang; others are ignored.  A null lang counts as "und", and a null text as empty.  A phrase
    that occurs ``support`` times or more, a times, is cut in two where the parts, found l and r times, go together worst:
    its score is a * a / (l * r) in millionths, rounded down.  A phrase goes if a longer one around it occurs at least
    ``covered`` in a hundred times as often.  Returns the ``most`` best of each language: lang, rank (from 1), phrase, a, l, r,
    n (the language's words) and score; equal scores go by a, then by the phrase's bytes.  Repeated rows count each time,
    and texts of any length are read whole.  An empty table gives an empty result.
    """
    counts = common.saved(word_counts(docs))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("words"))
    words = counts.filter(F.col("n") >= support)
    phrases = common.saved(frequent_phrases(docs, words, support, most_known))
    known = words.unionByName(phrases)

    split = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), split.alias("w")).select(
        "lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("rest"))
    for side, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    cuts = cuts.withColumns({"over": _exact("a") * _exact("a") * 1_000_000, "under": _exact("l") * _exact("r")})
    worst = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), worst.alias("cut"))

    inner = phrases.filter(F.size(split) == 3).select(
        "lang", F.explode(F.array(*[F.array_join(F.slice(split, i, 2), " ") for i in (1, 2)])).alias("phrase"), F.col("n").alias("around"))
    scored = scored.join(inner.groupBy("lang", "phrase").agg(F.max("around").alias("around")), ["lang", "phrase"], "left")
    scored = scored.filter(F.coalesce(100 * F.col("around") < covered * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= most)
    return top.join(F.broadcast(totals) if totals.limit(10_001).count() <= 10_000 else totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")

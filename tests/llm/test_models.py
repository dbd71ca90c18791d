"""Learned scores, judged on documents they didn't learn from.  All texts are made up for the tests."""

import random
import resource
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lodestream.llm import perplexity, quality, toxicity
from lodestream.llm.attention import BATCH, CONTEXT, SIDE, WINDOW, Attention, Ids, windows

HELD = staticmethod(lambda i: F.coalesce(i % 4 == 2, F.lit(False))).__func__


@pytest.fixture(scope="module")
def corpus(spark):
    r = random.Random(4)
    plain = [f"{a}{b}" for a in ("ba", "ko", "mi", "tu", "re") for b in ("n", "lo", "sa", "der", "")]
    rows, labels = [], []
    for i in range(400):
        text = [r.choice(plain) for _ in range(r.randrange(20, 80))]
        good, toxic = i % 3 > 0, i % 5 == 0
        if toxic:
            text[3::9] = ["grobian"] * len(text[3::9])
        rows.append((i, " ".join(text) if good else "".join(f"{w.upper()}!! " for w in text)))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, "ba"), (900, None), (901, "")], "doc_id bigint, text string")
    marks = spark.createDataFrame([*labels, (None, 1, 1), (900, None, None)], "doc_id bigint, quality int, toxic int")
    return docs.withColumn("score", F.lit("own")), marks


@pytest.mark.parametrize("operator, column", [(quality, "quality"), (toxicity, "toxic")])
def test_held_out_accuracy(corpus, operator, column):
    docs, labels = corpus
    model = operator.fit(docs, labels, HELD)
    rows = docs.select("doc_id", operator.score(F.col("text"), model).alias("s"))
    assert rows.count() == 403 and rows.filter("s is null or s < 0 or s > 1").count() == 0
    tested = rows.join(labels, "doc_id").filter(HELD(F.col("doc_id")) & F.col(column).isNotNull())
    assert tested.agg(F.avg(((F.col("s") >= 0.5) == (F.col(column) == 1)).cast("double"))).first()[0] > 0.95


def test_without_labels_every_text_gets_the_same_score(corpus):
    docs, labels = corpus
    for operator, least in ((quality, 0.5), (toxicity, 0.0)):
        model = operator.fit(docs, labels.limit(0), HELD)
        assert [r[0] for r in docs.select(operator.score(F.col("text"), model)).distinct().collect()] == [least]


@pytest.mark.parametrize("context", [0, CONTEXT])
def test_every_place_counts_in_one_window(context):
    for n in (0, 1, WINDOW - 1, WINDOW, 2 * WINDOW - CONTEXT, 200):
        text = np.arange(1, n + 1, dtype=np.uint16)
        x, y, counted = windows([text, text[:3]], 0, context)
        assert y[counted].tolist() == [*text.tolist(), 0, *text[:3].tolist(), 0]


def test_attention_gradients_match_differences():
    r = np.random.default_rng(0)
    model = Attention(np.ones(SIDE * SIDE))
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    x, y, counted = windows([r.integers(1, 90, 50).astype(np.uint16)], 0)
    seen = int(x[0, 3])
    grads = model._gradients(x, y, counted)
    for name, at in (("q", (seen, 3)), ("k", (seen, 1)), ("v", (seen, 0)), ("r", (seen, 5)), ("far", (3,)), ("group", (2, 2)),
                     ("group_base", (1,)), ("place", (int(y[0, 4]) % SIDE, 1, 2)), ("place_base", (int(y[0, 4]) % SIDE, 2))):
        start, step, losses = model.p[name][at], 1e-3, []
        for moved in (start + step, start - step):
            model.p[name][at] = moved
            losses.append(-model._gained(x, y, counted).astype(np.float64).mean())
        model.p[name][at] = start
        assert grads[name][at] == pytest.approx((losses[0] - losses[1]) / 2 / step, rel=5e-2, abs=2e-4)


def test_training_steps_reuse_memory():
    r = np.random.default_rng(3)
    model, texts = Attention(np.ones(SIDE * SIDE)), [r.integers(1, 90, 500).astype(np.uint16) for _ in range(200)]
    model.fit(texts, 0, 0.01)
    steps, pages = model.steps, resource.getrusage(resource.RUSAGE_THREAD).ru_minflt
    model.fit(texts, 0, 0.01)
    assert resource.getrusage(resource.RUSAGE_THREAD).ru_minflt - pages < 100 * (model.steps - steps)


def test_probabilities_of_all_next_ids_add_up_to_one():
    counts = np.random.default_rng(1).integers(0, 50, 3 * SIDE * SIDE)
    places = Ids(counts)
    model, edge = Attention(places.mass), int(places.place[places.edge])
    for before in ([], [5, 9, 2000]):
        texts = [places.place[[*before, i]] for i in range(len(counts))]
        gained = model.score(texts, edge).reshape(len(texts), -1)[:, len(before)]
        assert np.exp(gained + places.share).sum() == pytest.approx(1, abs=1e-3)


def test_large_answers_keep_their_shares():
    model = Attention(np.ones(SIDE * SIDE))
    model.p["group"][:], model.p["group_base"][:] = 0, np.arange(SIDE) + 100
    model.p["place"][:] = 0
    gained = model.score([np.array([i], np.uint16) for i in range(SIDE)], 0)[::2]  # the first place of each group
    assert np.diff(gained) == pytest.approx(np.ones(SIDE - 1), abs=1e-3)


def test_every_window_is_learned_from(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "STEPS", 1)
    r = np.random.default_rng(7)
    texts = [r.integers(0, 50, 2 * BATCH * WINDOW - 1).astype("<u2") for _ in range(16)]  # two steps each, with the text's end
    rows = spark.createDataFrame([((i,), t.tobytes()) for i, t in enumerate(texts)], "row struct<id: bigint>, ids binary")
    places = Ids(np.r_[np.bincount(np.concatenate(texts), minlength=50), len(texts)])
    assert perplexity.trained(rows, places, "<u2").steps == 2 * len(texts)


def test_words_lie_between_ascii_white_space():
    texts = [b"", b" ", b"One", b"\tA  b\r\n", "É\u00a0x\x0bY\x0c\x1cz\x85 ".encode(), b"\xff \xc3", b"last"]
    words, sizes = perplexity.cut_words(pa.array(texts, pa.binary()))
    want = [t.lower().split() for t in texts]
    assert words.to_pylist() == [w for t in want for w in t] and sizes.tolist() == [len(t) for t in want]


def test_words_encoded_together_get_their_own_ids(byte_tokens):
    plain = ["the", "été", "a.b!", "x" * 300, "1234", "don't", "😀"]
    for words in (plain, [*plain, "odd\u00a0", "\u3000"], ["one"]):
        got = perplexity.encoded([w.encode() for w in words], byte_tokens, "<u4")
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [byte_tokens.encode(" " + w).tolist() for w in words]


def test_word_counts_score(corpus, byte_tokens):
    docs, _ = corpus
    got = perplexity.score(docs, HELD, byte_tokens).collect()
    rows = [(r.doc_id, (r.text or "").lower().split() + [None]) for r in docs.collect()]
    seen = Counter(w for i, t in rows if i is None or i % 4 != 2 for w in t)
    n, v = seen.total(), len(seen)
    want = sorted((i is None, i or 0, len(t), sum(seen[w] > 0 for w in t), round(sum(log10((seen[w] + 1) / (n + v + 1)) for w in t), 6)) for i, t in rows)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert perplexity.score(docs.limit(0), HELD, byte_tokens).count() == 0

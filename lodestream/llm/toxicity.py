"""Toxicity learned from confirmed toxic documents and unlabelled text.

Unlabelled text holds toxic documents too, so it can't serve as the clean class.  The risk of calling clean text toxic
is estimated instead from the unlabelled documents, less what the toxic share of them (the class prior) contributes.
That difference can't be negative; where it is, the model has begun to learn the sample by heart, and the step goes
the other way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import common, samples

#: Toxic and unlabelled documents to learn from at most, and signs (words and word beginnings) the model knows at most.
TOXIC, UNLABELLED, SIGNS = 3000, 9000, 3000
#: A sign must be in so many sampled toxic documents, and be so many times as common there as in other text.
FEWEST, LIFT = 5, 1.5
#: Lengths of the word beginnings that count as signs, for words that take endings.
STEMS = (4, 5, 6)
#: Weight of the penalty that keeps signs without a clear effect out of the model.
LASSO = 0.001

_words = re.compile(r"[^\W_]+").findall


def signs(text: str) -> set[str]:
    """The distinct words of a text in lower case, and their beginnings, marked with an asterisk."""
    words = set(_words(text.lower()))
    return words.union(*[{w[:n] + "*" for w in words if len(w) > n} for n in STEMS])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Rows:
    """Documents as lists of word numbers, for sums over words and over documents."""

    def __init__(self, lists: list[list[int]], words: int):
        self.n, self.words = len(lists), words
        self.doc = np.repeat(np.arange(self.n), [len(x) for x in lists])
        self.word = np.array([w for x in lists for w in x], np.int64)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, weights[self.word], self.n)

    def spread(self, per_doc: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, per_doc[self.doc], self.words)


def fit_non_negative(toxic: Rows, unlabelled: Rows, prior: float, rounds: int = 400, rate: float = 0.1,
                     lasso: float = LASSO) -> tuple[np.ndarray, float]:
    """Logistic weights and offset that minimise the non-negative positive-unlabelled risk.

    ``lasso`` times the sum of the weights' sizes is added to the risk, so signs that toxic documents hold no more often
    than chance would have it get no weight.
    """
    w, b = np.zeros(toxic.words), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, rounds + 1):
        p, u = _sigmoid(toxic.totals(w) + b), _sigmoid(unlabelled.totals(w) + b)
        clean_risk = -np.log(1 - u + 1e-12).mean() + prior * np.log(1 - p + 1e-12).mean()
        # Slopes of the losses by each document's total: p - 1 where it should be toxic, p where it should be clean.
        as_clean = (u / unlabelled.n, -prior * p / toxic.n)
        if clean_risk >= 0:
            of_toxic, of_rest = prior * (p - 1) / toxic.n + as_clean[1], as_clean[0]
        else:
            of_toxic, of_rest = -as_clean[1], -as_clean[0]
        g = np.r_[toxic.spread(of_toxic) + unlabelled.spread(of_rest), of_toxic.sum() + of_rest.sum()]
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        pace = rate * (1 - step / (rounds + 1)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-4)
        move = pace * mean / (1 - 0.9 ** step)
        w, b = w - move[:-1], b - float(move[-1])
        w = np.sign(w) * np.maximum(np.abs(w) - pace[:-1] * lasso, 0)
    return w, b


def fit(docs: DataFrame, labels: DataFrame, held_out, column: str = "toxic", prior: float | None = None) -> dict | None:
    """Learn from the documents outside the test fold; None if none is confirmed toxic.

    ``prior`` is the toxic share of all text; by default the share among the labelled documents outside the test fold.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col(column).isNotNull())
    if prior is None:
        prior = known.agg(F.avg(F.col(column).cast("double"))).first()[0] or 0.0
    if prior <= 0:
        return None
    prior = min(prior, 0.95)
    toxic = samples.labelled(docs, known.filter(F.col(column) == 1), column, held_out, TOXIC)
    rest = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).filter(~held_out(F.col("doc_id")))
    few = rest.select("doc_id").dropna().orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id").limit(UNLABELLED)
    few = few.select(F.col("doc_id").alias("id")).distinct()
    rest = rest.join(F.broadcast(few), F.col("doc_id") == F.col("id")).select("text", F.lit(0).alias("label"))
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b.label, "signs": [sorted(signs(t)) for t in b.text]})

    rows = common.saved(toxic.unionByName(rest).mapInPandas(read, "label int, signs array<string>"))
    size = rows.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not size[0] or not size[1]:
        return None
    share = lambda k: F.count_if(F.col("label") == k) / size[1 - k]
    counts = (rows.select("label", F.explode("signs").alias("sign")).groupBy("sign")
              .agg(F.count_if(F.col("label") == 1).alias("n"), share(1).alias("p"), share(0).alias("u"))
              .filter((F.col("n") >= FEWEST) & (F.col("p") > LIFT * F.col("u"))))
    known = {r.sign: i for i, r in enumerate(counts.orderBy(F.desc(F.col("p") - F.col("u")), "sign").limit(SIGNS).collect())}

    def numbers(lists: pd.Series) -> pd.Series:
        return pd.Series([[known[w] for w in x if w in known] for x in lists])

    found = rows.select("label", F.pandas_udf(numbers, "array<int>")("signs").alias("n")).collect()
    found = sorted((r.label, list(r.n)) for r in found)
    w, b = fit_non_negative(*[Rows([n for label, n in found if label == k], len(known)) for k in (1, 0)], prior)
    return {"weights": {sign: float(w[i]) for sign, i in known.items() if abs(w[i]) > 1e-3}, "offset": b}


def score(text: Column, model: dict | None) -> Column:
    """Probability that a text is toxic.  Null counts as empty; 0 for every text if no toxic example was there."""
    if model is None:
        return F.lit(0.0)
    weights, offset = model["weights"], model["offset"]

    def of(texts: pd.Series) -> pd.Series:
        known = weights.keys()
        totals = [sum(map(weights.__getitem__, known & signs(t))) for t in texts]
        return pd.Series(_sigmoid(np.array(totals, np.float64) + offset), dtype="float64")

    return F.pandas_udf(of, "double")(F.coalesce(text, F.lit("")))

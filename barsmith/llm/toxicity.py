"""Toxicity of documents from their most significant passages.

Words get log-odds of toxic against other documents, with a Dirichlet prior from both together
that keeps rare words near zero. A linear scan finds every maximal-scoring segment of a text, in
which all other words cost a little. Extreme-value statistics give the number of segments as good
that a text of this length holds by chance; the evidence of all significant segments together is
turned into a probability by a logistic curve fitted on the same labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import written

WORDS = re.compile(r"\w+")
#: Labelled documents of each class that a model is fitted on at most.
SAMPLE = 10_000
#: Weight of the prior in documents, as a share of the sample; least evidence for a word; cost of other words.
PRIOR, MIN_Z, MIN_WEIGHT, COST = 0.05, 3.2, 1.5, 0.05
#: A segment counts if a text of its length holds fewer than this many by chance.
MAX_CHANCE = 0.5


class Model(NamedTuple):
    """Weights of words; decay of chance scores; logistic curve."""

    weights: dict[str, float]
    decay: float
    slope: float = 1.0
    offset: float = 0.0


def segments(scores: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score), given the words that score.

    `scores` has (place, score) of the words with a score of their own, in order; every other word
    costs COST. Linear in the number of scoring words: each segment knows the nearest earlier one that
    starts lower, so those in between are never looked at again.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum up to its end
    lower: list[int] = []
    total, last = 0.0, -1
    for place, score in scores:
        total -= COST * (place - last - 1)
        before, total, last = total, total + score, place
        if score <= 0:
            continue
        new = (place, place, before, total)
        k = len(found) - 1
        while k >= 0:
            if found[k][2] >= new[2]:  # starts no lower: look further left
                k = lower[k]
            elif found[k][3] >= new[3]:  # the left one ends higher: they stay apart
                break
            else:
                new, before = (found[k][0], new[1], found[k][2], new[3]), lower[k]
                del found[k:], lower[k:]
                k = before
        found.append(new)
        lower.append(k)
    return [(first, end, high - low) for first, end, low, high in found]


def toxic_passages(text: str | None, model: Model) -> list[tuple[int, int, float]]:
    """Significant segments of a text: first and last word, and -log of the number expected by chance."""
    words = WORDS.findall((text or "").lower())
    weights = model.weights
    scored = [] if weights.keys().isdisjoint(words) else [(k, weights[w]) for k, w in enumerate(words) if w in weights]
    chance = np.log(len(words) or 1)
    found = ((i, j, model.decay * s - chance) for i, j, s in segments(scored))
    return [x for x in found if x[2] > -np.log(MAX_CHANCE)]


def evidence(text: str | None, model: Model) -> float:
    return sum(x[2] for x in toxic_passages(text, model))


def fit(rows: DataFrame) -> Model | None:
    """Fits word weights and calibration on rows (label 0 or 1, text); None without both classes.

    `rows` is read twice, so it should be a written table, and bounded: the words kept are collected.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for label, text in batch.itertuples(index=False):
                seen.update((w, label) for w in {"", *WORDS.findall((text or "").lower())})
                if len(seen) > 200_000:
                    yield rows_of(seen)
                    seen.clear()
        yield rows_of(seen)

    def rows_of(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame([(w, label, n) for (w, label), n in seen.items()], columns=["word", "label", "n"])

    counts = rows.select("label", "text").mapInPandas(counted, "word string, label int, n long")
    of = {c: F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).cast("double").alias(f"n{c}") for c in (0, 1)}
    counts = written(counts.groupBy("word").agg(of[0], of[1]), "toxic-words")
    sizes = counts.where("word = ''").first()  # the empty word stands for the document itself
    if sizes is None or not sizes["n0"] or not sizes["n1"]:
        return None
    n0, n1 = sizes["n0"], sizes["n1"]
    mean = PRIOR * (F.col("n0") / n0 + F.col("n1") / n1) / 2
    a0, a1 = F.col("n0") + n0 * mean, F.col("n1") + n1 * mean
    odds = F.log(a1 / (n1 * (1 + PRIOR) - a1 + 0.5)) - F.log(a0 / (n0 * (1 + PRIOR) - a0 + 0.5))
    kept = counts.where("word != ''").select("word", "n0", odds.alias("weight"), (odds / F.sqrt(1 / a1 + 1 / a0)).alias("z"))
    kept = kept.where((F.col("z") >= MIN_Z) & (F.col("weight") >= MIN_WEIGHT)).collect()
    weights = {r["word"]: r["weight"] for r in kept}
    # Decay of chance scores: the positive root of E[exp(decay * score)] = 1 for words of ordinary documents.
    length = max(1.0, counts.agg(F.sum("n0")).first()[0])
    shares = np.array([(r["n0"] + 0.5) / length for r in kept])
    scores = np.array([r["weight"] for r in kept])

    def excess(decay: float) -> float:
        return float((shares * np.exp(np.minimum(decay * scores, 700))).sum() + max(0.0, 1 - shares.sum()) * np.exp(-decay * COST) - 1)

    low, high = 1e-6, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    model = Model(weights, low)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [np.log1p(evidence(t, model)) for t in batch["text"]]})

    sample = rows.select("label", "text").mapInPandas(measured, "label int, x double").toPandas()
    x, y = np.stack([sample["x"], np.ones(len(sample))], axis=1), sample["label"].to_numpy()
    by_class = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    line = np.zeros(2)
    for _ in range(25):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (by_class * (y - p)) - 0.1 * line
        line += np.linalg.solve((x * (by_class * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return model._replace(slope=float(line[0]), offset=float(line[1]))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (probability of being toxic) of every whole text.

    `labels` has doc_id and toxic (0 or 1) of the documents to learn from, of which at most SAMPLE per
    class are used; null labels are ignored. Without both classes every score is 0. Null and empty
    texts have no passages and score low. Other columns are ignored.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).distinct()
    order = F.xxhash64("doc_id")
    sample = known.where("label = 1").orderBy(order).limit(SAMPLE).unionByName(known.where("label = 0").orderBy(order).limit(SAMPLE))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")  # bounded by SAMPLE
    model = fit(written(texts, "toxic-sample"))
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        x = np.array([np.log1p(evidence(t, model)) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -500, 500))))

    return docs.select("doc_id", score("text").alias("score"))

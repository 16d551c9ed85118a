"""Quality of documents by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics. Each class has its own mean and a
covariance that is shrunk towards a diagonal one; a document's score compares the two Gaussian log
densities, whose Mahalanobis terms use the Cholesky factors computed once after fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import written

#: Share of each class covariance that is replaced by the diagonal of the pooled one.
SHRINKAGE = 0.2
#: Byte values by class: lower case, upper case, digits, white space, marks of sentences, others of ASCII.
BYTES = np.zeros(256, np.int64)
for _class, _members in enumerate(
    [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r", b".,;:'\"()-?", b"!#$%&*+/<=>@[\\]^_`{|}~"], 1
):
    BYTES[list(_members)] = _class


def statistics(text: str | None) -> list[float]:
    """Length, word length, repetition, vocabulary and character classes of a text; null counts as empty."""
    text = text or ""
    words, lines = text.split(), text.split("\n")
    n = len(words)
    values = np.frombuffer(text.encode(), np.uint8)
    counts = np.bincount(BYTES, np.bincount(values, minlength=256), 7)
    share = np.sqrt((counts[1:] + 0.1) / (len(values) + 1))
    repeats = sum(map(eq, words, words[1:]))
    distinct = len(set(words))
    return [
        np.log1p(n),
        np.log((len(text) - n + 2) / (n + 1)),
        np.sqrt((repeats + 0.1) / (n + 1)),
        np.log((distinct + 1) / (n + 1)) / np.log(n + 3),
        np.sqrt((len(lines) - len(set(lines)) + 0.1) / (len(lines) + 1)),
        *share,
    ]


class Model(NamedTuple):
    """Of both classes: log prior less half the log determinant, mean, and inverse Cholesky factor."""

    constants: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        logs = [c - (((rows - m) @ f.T) ** 2).sum(axis=1) / 2 for c, m, f in zip(*self, strict=True)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(rows: DataFrame) -> Model | None:
    """Fits the two classes from all rows (label 0 or 1, features), by sums that tasks pre-aggregate.

    None if a class has no rows.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, own in batch.groupby("label"):
                x = np.stack(own["features"].to_numpy())
                x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
                i, j = np.indices((x.shape[1],) * 2)
                yield pd.DataFrame({"label": label, "i": i.ravel(), "j": j.ravel(), "total": (x.T @ x).ravel()})

    totals = rows.select("label", "features").mapInPandas(sums, "label int, i int, j int, total double")
    cells = totals.groupBy("label", "i", "j").agg(F.sum("total").alias("total")).orderBy("label", "i", "j").collect()
    size = round((len(cells) / 2) ** 0.5)
    if len({r["label"] for r in cells}) < 2:
        return None
    moments = np.array([r["total"] for r in cells]).reshape(2, size, size)
    n = moments[:, 0, 0]
    means = moments[:, 0, 1:] / n[:, None]
    spread = moments[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None]
    pooled = np.diag(np.diag((spread * n[:, None, None]).sum(axis=0) / n.sum())) + 1e-6 * np.eye(size - 1)
    factors = np.linalg.cholesky((1 - SHRINKAGE) * spread + SHRINKAGE * pooled)
    constants = np.log(n / n.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Model(constants, means, np.linalg.inv(factors))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (probability of good quality) of every document.

    `labels` has doc_id and quality (0 or 1) of the documents to learn from; null labels are ignored.
    Without documents of both classes every score is the share of good ones, or 0.5. Null and empty
    texts are scored like any other. Other columns are ignored.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts])

    rows = written(docs.select("doc_id", measured("text").alias("features")), "quality-features")
    known = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label")).distinct()
    known = rows.join(known, "doc_id")
    model = fit(known)
    if model is None:
        share = known.agg(F.avg("label")).first()[0]
        return rows.select("doc_id", F.lit(0.5 if share is None else float(share)).alias("score"))

    @F.pandas_udf("double")
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(features.to_numpy())) if len(features) else [], dtype=float)

    return rows.select("doc_id", score("features").alias("score"))

"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Inverted multi-index. Each half of the vectors has its own codebook; a row lies in the cell of its
two nearest codewords. For an anchor, a codeword's half-score plus the reach of its radius bounds the
half-scores of all rows there, so the sum of two bounds every row of a cell. A heap visits the
cells by falling bound, and stops once the rows found so far can't be beaten.

Rows are dealt into blocks with an index each, and every anchor is put to every block. The best
rows of the blocks are then ranked together, so the result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.common import written

#: Rows that the codebooks are fitted on, at most; all rows are indexed.
SAMPLE = 20_000
CODEWORDS = 16
#: Rows, and anchors, that one task holds at most, about.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 16, 1 << 14
#: Rows that are worth a block of their own while tasks are free.
LEAST_ROWS = 1 << 12
#: Rows that a search scores at once, at least.
STEP = 512


def codebook(points: np.ndarray, words: int, rounds: int = 10) -> np.ndarray:
    """Codewords for the points, by k-means."""
    words = min(words, len(points))
    centers = points[np.random.default_rng(words).choice(len(points), words, replace=False)]
    for _ in range(rounds):
        own = nearest(points, centers)
        for k in np.unique(own):
            centers[k] = points[own == k].mean(axis=0)
    return centers


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.argmin((centers**2).sum(axis=1) - 2 * points @ centers.T, axis=1)


class MultiIndex:
    """Rows of one block by cell, with the radius of each codeword."""

    def __init__(self, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.half, self.books = books[0].shape[1], books
        halves = vectors[:, : self.half], vectors[:, self.half :]
        codes = [nearest(h, book) for h, book in zip(halves, books, strict=True)]
        self.radii = []
        for h, book, code in zip(halves, books, codes, strict=True):
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.linalg.norm(h - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.vectors = vectors[self.order]
        self.starts = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1))

    def search(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Places of rows, their scores, and a bound that no row still to come exceeds; the last bound is -inf."""
        bounds, ranks = [], []
        for part, book, radius in zip((anchor[: self.half], anchor[self.half :]), self.books, self.radii, strict=True):
            bound = book @ part + radius * np.linalg.norm(part)
            ranks.append(np.argsort(-bound))
            bounds.append(bound[ranks[-1]])
        slack = 1e-9 * (abs(bounds[0]).max() + abs(bounds[1]).max()) + 1e-9
        heap, held, count = [(-(bounds[0][0] + bounds[1][0]), 0, 0)], [], 0
        while heap:
            _, i, j = heapq.heappop(heap)
            cell = ranks[0][i] * len(ranks[1]) + ranks[1][j]
            start, end = self.starts[cell], self.starts[cell + 1]
            if end > start:
                held.append(np.arange(start, end))
                count += end - start
            # Each cell enters once: from above in the first column, else from the left.
            if j + 1 < len(bounds[1]):
                heapq.heappush(heap, (-(bounds[0][i] + bounds[1][j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(bounds[0]):
                heapq.heappush(heap, (-(bounds[0][i + 1] + bounds[1][0]), i + 1, 0))
            if count and (count >= STEP or not heap):
                rows = np.concatenate(held)
                yield self.order[rows], self.vectors[rows] @ anchor, -heap[0][0] + slack if heap else -np.inf
                held, count = [], 0


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores, best first; of equal ones, the smallest ids."""
    return np.lexsort((ids, -scores))[:count]


def positives(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor, count: int) -> list[tuple]:
    """The anchor's best other rows of its own label: (id, score)."""
    found, scores = np.empty(0, ids.dtype), np.empty(0)
    for rows, new, bound in index.search(anchor.vector):
        fits = (labels[rows] == anchor.label) & (ids[rows] != anchor.id)
        found, scores = np.append(found, ids[rows[fits]]), np.append(scores, new[fits])
        top = best(scores, found, count)
        found, scores = found[top], scores[top]
        if len(top) == count and scores[-1] > bound:
            break
    return [(int(i), float(s)) for i, s in zip(found, scores, strict=True)]


def negatives(index: MultiIndex, ids: np.ndarray, labels: np.ndarray, anchor, count: int, window: tuple[int, int]) -> list[tuple]:
    """For each of the anchor's positives, the best rows of other labels in its window: (positive, score, id, score)."""
    low, high = window
    kept = [(p["id"], p["score"], np.empty(0, ids.dtype), np.empty(0)) for p in anchor.positives]
    for rows, new, bound in index.search(anchor.vector):
        other = labels[rows] != anchor.label
        rows, new, settled = rows[other], new[other], True
        for k, (positive, score, found, scores) in enumerate(kept):
            fits = (low * score <= 100 * new) & (100 * new <= high * score)
            if fits.any():
                found, scores = np.append(found, ids[rows[fits]]), np.append(scores, new[fits])
                top = best(scores, found, count)
                found, scores = found[top], scores[top]
                kept[k] = positive, score, found, scores
            settled &= 100 * bound < low * score or (len(found) == count and scores[-1] > bound)
        if settled:
            break
    return [(p, s, int(i), float(n)) for p, s, found, scores in kept for i, n in zip(found, scores, strict=True)]


def hard_negatives(
    vectors: DataFrame, is_anchor: Column | str, n_positives: int = 5, n_negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in the positive's window.

    `vectors` holds vec_id, label and embedding; the score of a row is its inner product with the anchor's.
    A row is a negative if its score lies between `window` percent of the positive's; higher scores come first,
    ties by the smaller vec_id. Rows with a null in vec_id, label or embedding, or a non-finite component, take no part;
    of rows that share a vec_id the least by label and embedding counts. All embeddings must have one length; another raises an error.
    Anchors without a positive or a negative give no rows, and so does an empty table. Other columns are ignored.

    Scores are doubles, and exact for integer components of moderate size.
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    sound = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    used = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(sound).withColumn("anchor", F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor)
    one = F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce("anchor", F.lit(False)).alias("anchor")))
    rows = written(used.groupBy(F.col("vec_id").cast("long").alias("id")).agg(one.alias("_v")).select("id", "_v.*"), "negatives-rows")
    shortest, longest, n_rows, n_anchors = rows.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.count("*"), F.count_if("anchor")).first()
    if shortest != longest:
        raise ValueError(f"embeddings have {shortest} to {longest} dimensions")
    if not n_anchors:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double")

    sample = np.stack(rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toPandas()["vector"].to_numpy())
    half = -(-longest // 2)
    books = codebook(sample[:, :half], CODEWORDS), codebook(sample[:, half:], CODEWORDS)
    blocks = max(-(-n_rows // BLOCK_ROWS), min(-(-n_rows // LEAST_ROWS), rows.sparkSession.sparkContext.defaultParallelism))
    parts = -(-n_anchors // BLOCK_ANCHORS)
    # Every block of rows meets every part of the anchors once.
    block, part = (F.pmod(F.xxhash64(F.lit(k), "id"), F.lit(n)).cast("int") for k, n in enumerate((blocks, parts)))
    indexed = rows.select("id", "label", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def ask(anchors: DataFrame, answer: Callable[..., list[tuple]], schema: str) -> DataFrame:
        """What `answer` finds for each anchor in each block of rows."""
        names = [field.split()[0] for field in schema.split(", ")]

        def run(here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(here) and len(asked):
                index = MultiIndex(np.stack(here["vector"].to_numpy()), books)
                ids, labels = here["id"].to_numpy(), here["label"].to_numpy()
                found = [(a.id, *f) for a in asked.itertuples(index=False) for f in answer(index, ids, labels, a)]
            return pd.DataFrame(found, columns=names)

        put = anchors.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
        return indexed.groupBy("block", "part").cogroup(put.groupBy("block", "part")).applyInPandas(run, schema)

    def first(rows: DataFrame, keys: list[str], item: str, score: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), item)
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = rows.where("anchor").select("id", "label", "vector")
    near = ask(anchors, lambda *a: positives(*a, n_positives), "anchor_id long, positive_id long, positive_score double")
    near = first(near, ["anchor_id"], "positive_id", "positive_score", n_positives)
    lists = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asked = written(anchors.join(lists, "id"), "negatives-anchors")
    schema = "anchor_id long, positive_id long, positive_score double, negative_id long, negative_score double"
    hard = first(ask(asked, lambda *a: negatives(*a, n_negatives, window), schema), ["anchor_id", "positive_id"], "negative_id", "negative_score", n_negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

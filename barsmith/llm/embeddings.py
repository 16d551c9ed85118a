"""Near-duplicate embeddings: exact links above a cosine similarity.

Subspace pigeonhole join. Unit vectors with cosine c are sqrt(2 - 2c) apart. After a random
rotation a vector is split into blocks of few dimensions; of any two vectors within that
distance, at least one block differs by no more than its proportional share of the squared
distance. Each block is range-joined by a tree over all its dimensions, the candidates are
verified exactly, and a pair counts in the first block that finds it.

Vectors are stored once, in chunks. Every chunk meets every other one where it is read, so
neither disk nor network carries copies of vectors, and memory holds two chunks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import components, written

BLOCK = 8
#: Vectors of a chunk; a task compares two chunks at once.
CHUNK = 16384


def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def turned(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, rotated, as (row, block, dimension); the last block is padded with zeros."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    flat = unit @ rotation(vectors.shape[1])
    return np.pad(flat, ((0, 0), (0, -flat.shape[1] % BLOCK))).reshape(len(flat), -1, BLOCK)


def budget(size: int, cosine: float) -> float:
    """Squared distance that one block may have: its share of the whole, and room for rounding."""
    blocks = -(-size // BLOCK)
    return (2 - 2 * cosine) / blocks * (1 + 1e-9) + 1e-12


def within(a: np.ndarray, b: np.ndarray, limit: float, leaf: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the points of `a` and `b` that are at most sqrt(limit) apart, and perhaps a few more.

    Halves `a` at the median of its widest dimension until few points are left, and keeps of `b` only
    what lies near enough to each half. Gives the pairs of one such leaf at a time.
    """
    reach = np.float32(limit**0.5 + 1e-5)
    # One product of these gives squared distances: |a|^2 - 2ab + |b|^2.
    one = np.ones((max(len(a), len(b)), 1))
    left = np.hstack([a, (a**2).sum(axis=1, keepdims=True), one[: len(a)]]).astype(np.float32)
    right = np.hstack([-2 * b, one[: len(b)], (b**2).sum(axis=1, keepdims=True)]).astype(np.float32)
    todo = [(np.arange(len(a)), np.arange(len(b)))]
    while todo:
        i, j = todo.pop()
        if not len(j):
            continue
        if len(i) <= leaf:
            near = np.flatnonzero(left[i] @ right[j].T <= limit + 1e-5)
            p, q = np.divmod(near, len(j))
            yield i[p], j[q]
            continue
        widest = int(np.argmax(np.ptp(left[i, : a.shape[1]], axis=0)))
        own, other = left[i, widest], right[j, widest] / -2
        order = np.argpartition(own, len(i) // 2)
        middle = own[order[len(i) // 2]]
        todo.append((i[order[: len(i) // 2]], j[other <= middle + reach]))
        todo.append((i[order[len(i) // 2 :]], j[other >= middle - reach]))


def join(low: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """`low`, which names the smallest known member of each one's group, after the groups of `i` and `j` are joined."""
    while len(i):
        p, q = low[i], low[j]
        apart = p != q
        i, j, p, q = i[apart], j[apart], p[apart], q[apart]
        np.minimum.at(low, np.maximum(p, q), np.minimum(p, q))
        while (low != low[low]).any():
            low = low[low]
    return low


def links_between(a: Chunk, b: Chunk, cosine: float) -> pd.DataFrame:
    """Links per vector between two chunks, or within one, and the smallest vector linked through them.

    Gives at most one row for each vector, whatever the number of links.
    """
    same = a.number == b.number
    blocks_a, blocks_b = turned(a.vectors), turned(b.vectors)
    unit_a, unit_b = (x.vectors / np.linalg.norm(x.vectors, axis=1, keepdims=True) for x in (a, b))
    ids, copies = (a.ids, a.copies) if same else (np.concatenate([x, y]) for x, y in ((a.ids, b.ids), (a.copies, b.copies)))
    shift = 0 if same else len(a.ids)
    order = np.argsort(ids)
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    links, low = np.zeros(len(ids), np.int64), np.arange(len(ids))
    limit = budget(a.vectors.shape[1], cosine)
    for block in range(blocks_a.shape[1]):
        for i, j in within(blocks_a[:, block], blocks_b[:, block], limit):
            if same:
                i, j = i[i < j], j[i < j]
            for at in range(0, len(i), 1 << 16):  # keeps the memory of the exact check bounded
                p, q = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                true = np.einsum("ij,ij->i", unit_a[p], unit_b[q]) >= cosine
                p, q = p[true], q[true]
                gaps = ((blocks_a[p] - blocks_b[q]) ** 2).sum(axis=2)
                first = np.argmax(gaps <= limit, axis=1) == block
                p, q = p[first], q[first] + shift
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                low = join(low, place[p], place[q])
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked], "low": ids[order][low[place[linked]]]})


class Chunk(NamedTuple):
    """Vectors that are stored and compared together."""

    number: int
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray


def chunks(vectors: DataFrame) -> DataFrame:
    """Rows (id, copies, vector) packed into one row per chunk: chunk, ids, copies, vectors."""
    kind = "f4" if "float" in dict(vectors.dtypes)["vector"] else "f8"

    def packed(batches):
        rows, held = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                rows.append(batch)
                held += len(batch)
            while held >= CHUNK or (batch is None and held):
                whole = pd.concat(rows)
                part, rows, held = whole[:CHUNK], [whole[CHUNK:]], max(held - CHUNK, 0)
                yield pd.DataFrame({
                    # The smallest id tells chunks apart.
                    "chunk": [part["id"].min()], "ids": [part["id"].to_numpy("i8").tobytes()],
                    "copies": [part["copies"].to_numpy("i8").tobytes()],
                    "vectors": [np.stack(part["vector"].to_numpy()).astype(kind).tobytes()],
                })

    return vectors.mapInPandas(packed, "chunk long, ids binary, copies binary, vectors binary")


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (it is the smallest of its component).

    Cosine similarity is taken in double precision. Vectors that are null, empty, zero or hold a
    null or non-finite component are linked with nothing. Equal vectors are linked, but only one
    of them is compared. All usable vectors must have the same length; another length raises an
    error. An empty table gives no rows. Other columns are ignored.
    """
    sound = F.expr("""size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x)
        AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)""")
    key = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    keyed = vectors.select("vec_id", F.col("embedding").alias("vector"), F.when(F.coalesce(sound, F.lit(False)), key).alias("key"))
    rows = written(keyed.select("vec_id", "key", F.size("vector").alias("size")), "vector-keys")
    used = rows.where("key IS NOT NULL")
    shortest, size, number = used.agg(F.min("size"), F.max("size"), F.count_distinct("key")).first()
    if size is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if shortest != size:
        raise ValueError(f"embeddings have {shortest} to {size} dimensions")
    single = keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    # Few tasks, so that chunks are full.
    stored = written(chunks(single.select("id", "copies", "vector").coalesce(-(-number // CHUNK))), "vector-chunks")
    kind = "f4" if "float" in dict(keyed.dtypes)["vector"] else "f8"

    def compare(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                a, b = (
                    Chunk(at, np.frombuffer(ids, "i8"), np.frombuffer(copies, "i8"), np.frombuffer(data, kind).reshape(-1, size).astype(float))
                    for at, ids, copies, data in (row[:4], row[4:])
                )
                yield links_between(a, b, cosine)

    others = stored.select(*[F.col(c).alias(f"other_{c}") for c in stored.columns])
    links = written(stored.join(others, F.col("chunk") <= F.col("other_chunk")).mapInPandas(compare, "id long, links long, low long"), "vector-links")
    groups = components(links.select(F.col("id").alias("a"), F.col("low").alias("b")), "vector-components")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    heads = used.groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    known = heads.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    return rows.join(written(known, "vector-results"), "key", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )

"""Pack tokenized documents into few sequences of a fixed length.

Bulk-synchronous best-fit. Documents and gaps are ordered by size; a sweep from the largest
documents down gives each one the smallest gap that holds it, documents that want the same gap
are served by rank, the gaps shrink, and the next sweep follows. Documents of one length are
interchangeable, so a sweep moves all documents of a length at once: what is swept is the table
of counts by length, which has one row for each possible length however many documents there
are. The cluster counts and ranks the documents, and finds each one's place by its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.bpe import BoundaryEncoder, map_ids
from barsmith.llm.common import numbered, written


def sweep(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for `counts[length]` documents of each length.

    A row (length, first, last, sequence, copies, offset) places the documents of that length with
    ranks first to last: `copies` of them side by side in each sequence from `sequence` on.
    """
    gaps: list[tuple[int, int, int]] = []  # size, first sequence, number of sequences
    places, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length,))
            if at < len(gaps):
                size, first, number = gaps.pop(at)
            else:
                size, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            copies = size // length
            placed = min(left, copies * number)
            full, rest = divmod(placed, copies)
            places.append((length, rank, rank + placed - 1, first, copies, capacity - size))
            for new, start, many in (
                (size - copies * length, first, full),
                (size - rest * length, first + full, min(rest, 1)),
                (size, first + full + min(rest, 1), number - full - min(rest, 1)),
            ):
                if new and many:
                    insort(gaps, (new, start, many))
            rank, left = rank + placed, left - placed
    return places


def pieces(docs: DataFrame, spec: str, capacity: int = 2048, end: int = 0) -> DataFrame:
    """Token pieces of each whole text, closed by the id `end` and cut only where longer than a sequence.

    doc_id, piece (from 0), start (ids of the document before it), length and ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers). A null or empty text is one piece that holds `end` alone.
    """

    def cut(doc_id: int, ids: np.ndarray, _: BoundaryEncoder) -> list[tuple]:
        ids = np.append(ids, np.array([end], "<u4"))
        parts = [ids[at : at + capacity] for at in range(0, len(ids), capacity)]
        return [(doc_id, k, k * capacity, len(p), zlib.crc32(p.tobytes())) for k, p in enumerate(parts)]

    return map_ids(docs, spec, "doc_id long, piece int, start long, length long, ids_crc32 long", cut)


def pack(items: DataFrame, order: list[str], capacity: int = 2048) -> DataFrame:
    """Adds sequence_id and offset to items that have a `length` from 1 to `capacity`.

    `order` names columns that identify an item. `items` is read several times and should be a
    written table. Items fill their sequence from offset 0 without gaps. No items give no rows.
    """
    spark = items.sparkSession
    # One row for each length there is: at most `capacity`, whatever the number of items.
    counts = {r["length"]: r["count"] for r in items.groupBy("length").count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths go from {min(counts)} to {max(counts)}; a sequence holds 1 to {capacity}")
    schema = "length long, first long, last long, sequence long, copies long, at long"
    places = spark.createDataFrame(sweep(counts, capacity), schema)
    past = F.col("rank") - F.col("first")
    ranked = numbered(items, ["length"], order, "rank")
    return (
        ranked.join(F.broadcast(places), "length")
        .where("rank BETWEEN first AND last")
        .select(
            *items.columns,
            (F.col("sequence") + F.floor(past / F.col("copies"))).cast("long").alias("sequence_id"),
            (F.col("at") + past % F.col("copies") * F.col("length")).cast("long").alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, spec: str, capacity: int = 2048) -> DataFrame:
    """Tokenizes whole documents and packs their pieces; one row per piece, with its sequence_id and offset."""
    return pack(written(pieces(docs, spec, capacity), "packing-pieces"), ["doc_id", "piece"], capacity)

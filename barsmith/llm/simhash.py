"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared at anchors. The anchors of a 32-bit half are the codewords of a
covering code: the perfect Golay code on 23 bits (radius 3) times the perfect Hamming code on 7
bits (radius 1). Two fingerprints at most 3 bits apart differ by at most 1 bit in one half, so
in that half the nearest codeword of either lies within the covering radius plus 1 of the other.
Each fingerprint is therefore sent to its nearest codeword as a resident and to every codeword
within radius plus 1 as a visitor, and compared there.

There are only 65,536 codewords, too few for billions of fingerprints, so the other half takes part
too. If one half differs by 1 bit, the other differs by at most 2, and one of its three pieces is
equal: a codeword and the value of a piece make an anchor. If one half does not differ at all, its
value is the anchor. That gives over a hundred million anchors, for about 50 rows per fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import WORD, components, written

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
#: Generator polynomials of the Golay [23, 12] and Hamming [7, 4] codes.
GOLAY, HAMMING = (23, 0b101011100011, 3), (7, 0b1011, 1)
HALF = 0xFFFFFFFF
#: First bit and number of bits of the pieces of a half.
PIECES = ((0, 11), (11, 11), (22, 10))
#: An anchor's number holds a codeword of 30 bits, the value of a piece above it, and its place from this bit on.
PLACE = 41


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text: a bit is set if more than half of its word shingles' XXH64 values set it.

    Fewer words than a shingle make one shingle; no words (or null) give 0.
    """
    words = [w.encode() for w in re.findall(WORD, (text or "").translate(LOWER))]
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    ends = ends[shingle - 1 :].tolist() if len(words) >= shingle else [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], 42) for i, j in zip(starts, ends, strict=True)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def coset_leaders(length: int, generator: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Of a perfect cyclic code: each single bit's syndrome, and each syndrome's lightest error."""
    degree = generator.bit_length() - 1
    single = []
    for bit in range(length):
        rest = 1 << bit
        while rest.bit_length() > degree:
            rest ^= generator << (rest.bit_length() - 1 - degree)
        single.append(rest)
    leaders = {0: 0}
    for _ in range(radius):
        for syndrome, error in list(leaders.items()):
            for bit in range(length):
                leaders.setdefault(syndrome ^ single[bit], error ^ (1 << bit))
    return np.array(single), np.array([leaders[s] for s in range(1 << degree)])


def nearest(words: np.ndarray, code: tuple[int, int, int]) -> np.ndarray:
    """A row per word: its nearest codeword, then those nearest after each bit is flipped.

    In a perfect code the flips reach exactly the codewords within radius plus 1.
    """
    single, leaders = coset_leaders(*code)
    syndrome = np.zeros_like(words)
    for bit, of_bit in enumerate(single):
        syndrome ^= np.where(words >> bit & 1, of_bit, 0)
    columns = [words ^ leaders[syndrome]]
    for bit, of_bit in enumerate(single):
        flipped = words ^ (1 << bit)
        columns.append(flipped ^ leaders[syndrome ^ of_bit])
    return np.stack(columns, axis=1)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For signed 64-bit fingerprints: (row, anchor, resident) of every anchor each one visits.

    Each half has four places: one for each piece of the other half, and one for its own whole value.
    """
    found = []
    halves = [(prints.view(np.uint64) >> np.uint64(32 * half) & np.uint64(HALF)).astype(np.int64) for half in (0, 1)]
    for half, (bits, other) in enumerate([halves, halves[::-1]]):
        golay, hamming = nearest(bits & 0x7FFFFF, GOLAY), nearest(bits >> 23 & 0x7F, HAMMING)
        every = np.concatenate([golay | hamming[:, :1] << 23, golay[:, :1] | hamming[:, 1:] << 23], axis=1)
        home = every[:, 0].copy()
        every.sort(axis=1)
        new = np.ones(every.shape, bool)
        new[:, 1:] = every[:, 1:] != every[:, :-1]
        row, column = np.nonzero(new)
        codeword = every[row, column]
        place = half * (len(PIECES) + 1)
        for k, (first, length) in enumerate(PIECES):
            piece = other[row] >> first & (1 << length) - 1
            found.append((row, codeword | piece << 30 | place + k << PLACE, codeword == home[row]))
        found.append((np.arange(len(bits)), bits | place + len(PIECES) << PLACE, np.ones(len(bits), bool)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def meeting_place(differing: Column) -> Column:
    """The first place where two fingerprints are sure to meet, given their differing bits.

    Null if they differ by more than one bit in both halves.
    """

    def within(bits: int) -> Column:
        return differing.bitwiseAND(F.lit(bits if bits < 1 << 63 else bits - (1 << 64)).cast("long"))

    places = []
    for half in (0, 1):
        own, other, place = 32 * half, 32 * (1 - half), half * (len(PIECES) + 1)
        for k, (first, length) in enumerate(PIECES):
            same = within((1 << length) - 1 << first + other) == 0
            places.append(F.when((F.bit_count(within(HALF << own)) <= 1) & same, place + k))
        places.append(F.when(within(HALF << own) == 0, place + len(PIECES)))
    return F.coalesce(*places)


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy()
        row, anchor, resident = anchors(prints)
        yield pd.DataFrame({"print": prints[row], "anchor": anchor, "resident": resident})


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the signed 64-bit fingerprint `print` of each whole text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("print"))


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most `max_bits` bits (3 at most), each pair once."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover fingerprints that are at most 3 bits apart")
    sent = prints.select("print").distinct().mapInPandas(_to_anchors, "print long, anchor long, resident boolean")
    sent = written(sent, "simhash-anchors")
    residents = sent.where("resident").select(F.col("print").alias("a"), "anchor")
    visitors = sent.select(F.col("print").alias("b"), "anchor")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits)
    here = F.shiftright(residents.anchor, PLACE) == meeting_place(differing)
    return residents.join(visitors, (residents.anchor == visitors.anchor) & near & here).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id that links of at most `max_bits` bits reach. Copies share
    one fingerprint, so only distinct fingerprints are compared. Null and empty texts have
    fingerprint 0 and are linked like any other; other columns of `docs` are ignored.
    """
    prints = written(fingerprints(docs, shingle), "simhash-prints")
    groups = components(linked_fingerprints(prints, max_bits), "simhash-links")
    smallest = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    joined = smallest.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    joined = written(joined, "simhash-groups")
    heads = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = written(joined.join(heads, "component").select("print", "component_id"), "simhash-components")
    return prints.join(by_print, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )

"""What conversations share: a trie of their turns, with what storing shared beginnings once would save.

Conversations are sorted by their turns and dealt in that order into shards, so that each shard
holds one stretch of the trie. A shard writes its trie as balanced parentheses, in which a node
opens where it is first met and closes after its subtree. The excess of open over closed ones,
with its minimum over growing blocks, finds every closing parenthesis; the rank of leaf pairs `()`
counts leaves, and cumulative arrays give the sums of subtrees.

Only nodes on the first or last path of a shard can go on in another one. These shared spines
are left out of the shards' sums and merged: a spine node takes the sums of all shards, and adds its
own figures to the nodes above it along one of its paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.common import written

#: Turns that one shard holds, about.
SHARD_TURNS = 1 << 17
ROOT = b""
SHARD = (
    "chain long, key binary, parent_key binary, parent_conv_id long, conv_id long, depth long, size long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, first_end long, ends string, ends_sha256 string"
)
NONE_SHA = hashlib.sha256(b"").hexdigest()


def closing(excess: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """The place of the closing parenthesis for each opening one.

    It is the first later place where the excess falls below that of the opening one. Blocks whose minimum
    stays at it or above are skipped: the search climbs to growing blocks, then down into the one that has it.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        low = levels[-1]
        low = np.append(low, low[-1:]) if len(low) % 2 else low
        levels.append(np.minimum(low[::2], low[1::2]))
    limit, at, level = excess[opening], opening + 1, np.full(len(opening), -1)
    for k, low in enumerate(levels):
        todo = level < 0
        here = np.minimum(at, len(low) - 1)
        hit = todo & ((at % 2 == 1) | (len(low) == 1)) & (at < len(low)) & (low[here] < limit)
        level[hit] = k
        todo &= ~hit
        at[todo] = (at[todo] + 1) // 2
    for k in range(len(levels) - 1, 0, -1):
        down = level == k
        left = 2 * at[down]
        at[down] = left + (levels[k - 1][left] >= limit[down])
        level[down] = k - 1
    return at


class Shard:
    """The trie of conversations that come sorted by their turns, then by id."""

    def __init__(self) -> None:
        self.parent, self.depth, self.size = [-1], [0], [0]
        self.ends: dict[int, list[int]] = {}
        self.turns: list[int] = [1]  # how many parentheses open and close in turn
        self.last: list[bytes] = []
        self.path = [0]
        self.first_path: list[tuple[int, bytes]] | None = None

    def add(self, conv_id: int, turns: list[bytes], sizes: np.ndarray) -> None:
        shared = next((k for k, (a, b) in enumerate(zip(self.last, turns, strict=False)) if a != b), min(len(self.last), len(turns)))
        self.turns += [len(self.last) - shared, len(turns) - shared]
        del self.path[shared + 1 :]
        for depth in range(shared, len(turns)):
            self.parent.append(self.path[-1])
            self.depth.append(depth + 1)
            self.size.append(int(sizes[depth]))
            self.path.append(len(self.parent) - 1)
        self.ends.setdefault(self.path[-1], []).append(conv_id)
        self.last = turns
        if self.first_path is None:
            self.first_path = self.keyed()

    def keyed(self) -> list[tuple[int, bytes]]:
        """The nodes of the last path with keys that are the same in every shard."""
        keys = [ROOT]
        for turn in self.last:
            keys.append(hashlib.md5(keys[-1] + turn).digest())
        return list(zip(self.path, keys, strict=True))

    def rows(self, chain: int) -> Iterator[pd.DataFrame]:
        """Finished nodes, and those of the first and last path with what this shard knows of them."""
        bits = np.repeat(np.arange(len(self.turns) + 1) % 2 == 0, [*self.turns, len(self.last) + 1])
        opening = np.flatnonzero(bits)
        close = closing(np.cumsum(np.where(bits, 1, -1)), opening)
        nodes = len(opening)
        own, after = np.arange(nodes), np.arange(nodes) + (close - opening + 1) // 2

        def below(values: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(values)])
            return total[after] - total[own]

        parent, size = np.array(self.parent), np.array(self.size)
        n_convs = below(np.array([len(self.ends.get(v, ())) for v in range(nodes)]))
        first, last = dict(self.first_path), dict(self.keyed())
        keys = first | last
        spine = np.isin(own, list(keys))
        leaf = ~spine & ~bits[opening + 1]
        low = [min(self.ends.get(v, [np.iinfo(np.int64).max])) for v in range(nodes)]
        for v in range(nodes - 1, 0, -1):
            low[parent[v]] = min(low[parent[v]], low[v])
        ends = [",".join(map(str, self.ends.get(v, ()))) for v in range(nodes)]
        made = pd.DataFrame({
            "chain": np.where(spine, np.where(np.isin(own, list(first)), chain, chain + 1), -1),
            "key": [keys.get(v) for v in range(nodes)],
            "parent_key": [keys.get(p) for p in self.parent],
            "parent_conv_id": pd.array([None if p in keys or p < 0 else low[p] for p in self.parent], "Int64"),
            "conv_id": pd.array(low, "Int64"),
            "depth": self.depth, "size": size, "n_convs": n_convs,
            "n_children": np.bincount(parent[~spine], minlength=nodes),
            "n_leaves": below(leaf), "saved_tokens": below(np.where(spine, 0, (n_convs - 1) * size)),
            "first_end": pd.array([self.ends[v][0] if v in self.ends else None for v in range(nodes)], "Int64"),
            "ends": [e if s and e else None for e, s in zip(ends, spine, strict=True)],
            "ends_sha256": [None if s else hashlib.sha256(e.encode()).hexdigest() for e, s in zip(ends, spine, strict=True)],
        })
        # The last path starts with nodes of the first one: it lists them too, with nothing to add.
        again = made[np.isin(own, list(first.keys() & last.keys()))]
        unknown = pd.array([None] * len(again), "Int64")
        yield made
        yield again.assign(chain=chain + 1, conv_id=unknown, n_convs=0, n_children=0, n_leaves=0, saved_tokens=0, first_end=unknown, ends=None)


def merge_spines(rows: DataFrame) -> DataFrame:
    """Whole figures of the nodes that several shards may hold, from the shards' rows of them."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.first(c).alias(c) for c in ("parent_key", "depth", "size")]
    merged = written(rows.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("chain").alias("owner"), *same, *sums), "trie-spines")
    children = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("_more"))
    merged = merged.join(children, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("_more", F.lit(0))).drop("_more")
    own = merged.select("key", "owner", (F.col("n_children") == 0).cast("long").alias("_leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("_saved"))
    # Each node counts on one of its paths, for itself and for all nodes above it.
    counts = F.col("owner") == F.col("chain")
    upward = Window.partitionBy("chain").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    along = rows.select("chain", "depth", "key").join(own, "key").select(
        "key", *[F.sum(F.when(counts, F.col(c)).otherwise(0)).over(upward).alias(c) for c in ("_leaf", "_saved")]
    )
    added = along.groupBy("key").agg(F.sum("_leaf").alias("_leaf"), F.sum("_saved").alias("_saved"))
    whole = merged.join(added, "key").withColumns({
        "n_leaves": F.col("n_leaves") + F.col("_leaf"), "saved_tokens": F.col("saved_tokens") + F.col("_saved")
    })
    return whole.join(hashed_ends(rows), "key", "left")


def hashed_ends(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node: the shards' lists of them are read in order, one at a time."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, sha = None, None
        for batch in batches:
            done = []
            for new, ends in zip(batch["key"], batch["ends"], strict=True):
                if new == key:
                    sha.update(b",")
                else:
                    if key is not None:
                        done.append((key, sha.hexdigest()))
                    key, sha = new, hashlib.sha256()
                sha.update(ends.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, sha.hexdigest())], columns=["key", "ends_sha256"])

    lists = rows.where("ends IS NOT NULL").select("key", "first_end", "ends")
    return lists.repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends").mapInPandas(digest, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one on.

    `turns` holds conv_id, turn, role and text; `conversations` may name further ones (conv_id) that have no
    turn. Turns are ordered by `turn`, null first, and those with equal numbers by a hash of their content;
    a repeated row is a repeated turn. A null role or text counts as empty; rows without a conv_id are
    ignored, as are other columns. No conversations give no rows.

    conv_id (the smallest that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves (beginnings
    below it that nothing continues, itself included), saved_tokens (UTF-8 bytes of text that its subtree would
    save if each beginning were stored once) and ends_sha256 (of the ids that end here, ascending, comma-joined).
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", content.alias("content"), F.octet_length(text).alias("size"))
    rows = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
        rows = rows.join(named, "conv_id", "full").withColumn("_turns", F.coalesce("_turns", F.array().cast(rows.schema["_turns"].dataType)))
    rows = written(rows.select(F.col("conv_id").cast("long"), F.col("_turns.content").alias("turns"), F.col("_turns.size").alias("sizes")), "trie-paths")
    n_turns, n_convs = rows.agg(F.coalesce(F.sum(F.size("turns")), F.lit(0)), F.count("*")).first()
    shards = max(-(-(n_turns + n_convs) // shard_turns), min(n_convs, rows.sparkSession.sparkContext.defaultParallelism), 1)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = Shard()
        for batch in batches:
            number = int(batch["shard"].iloc[0]) if len(batch) else 0
            for conv_id, path, sizes in zip(batch["conv_id"], batch["turns"], batch["sizes"], strict=True):
                shard.add(int(conv_id), list(path), sizes)
        if shard.ends:
            yield from shard.rows(2 * number)

    dealt = rows.repartitionByRange(shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = written(dealt.withColumn("shard", F.spark_partition_id()).mapInPandas(encode, SHARD), "trie-nodes")
    spines = written(merge_spines(nodes.where("key IS NOT NULL")), "trie-merged")
    whole = nodes.where("key IS NULL").unionByName(spines, allowMissingColumns=True)
    above = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    return whole.join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NONE_SHA)).alias("ends_sha256"),
    )

"""Deal documents into shards of near-equal bytes, with equal texts together.

Vector bin packing: every group of equal texts has a size in bytes, words and rows, and goes to
the shard whose residual capacity has the largest dot product with it. Groups that fill more
than a small share of a shard are placed one by one (there can only be a bounded number of
them); all others are first pooled by hash into a fixed number of cells, which are placed like
groups. Only a group with more bytes than a whole shard is split. What the driver sees is thus bounded, whatever the number of documents.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import numbered, written

#: Cells that light groups are pooled into, for each shard.
CELLS = 256


def place(vectors: np.ndarray, shards: int) -> list[int]:
    """The shard of each (bytes, words, rows) vector: largest first, by dot product with what is left.

    Only shards with room for its bytes, which must come out equal, are asked; if none has it, the emptiest takes it.
    """
    total = np.maximum(vectors.sum(axis=0), 1)
    share = vectors / total * shards
    left = np.ones((shards, share.shape[1]))
    out = [0] * len(share)
    for k in np.argsort(-share[:, 0], kind="stable"):
        fits = left[:, 0] >= share[k, 0]
        best = int(np.argmax(np.where(fits, left @ share[k], -np.inf) if fits.any() else left[:, 0]))
        left[best] -= share[k]
        out[k] = best
    return out


def shard(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard and slot (from 0, gapless).

    Bytes are near equal between shards. Equal texts share a shard unless they have more bytes
    than one holds; then they are split by doc_id into as few parts as fit. A null text counts as
    empty. An empty table gives no rows. Other columns of `docs` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.size(F.split(text, r"\s+")).cast("long").alias("words"),
            F.xxhash64(text).alias("key"),
        ),
        "shard-rows",
    )
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("rows")]
    total = rows.agg(*sums).first()
    if not total["rows"]:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    cells = shards * CELLS
    share = F.greatest(*(F.col(c) / F.lit(max(1, total[c])) for c in ("size", "words", "rows")))
    heavy = rows.groupBy("key").agg(*sums).withColumn("share", share).where(F.col("share") * cells > 1)
    # At most three times as many heavy groups as cells: each has over 1 / cells of some total.
    heavy = heavy.select("key", F.ceil(F.col("size") * shards / F.lit(total["size"])).cast("long").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    items = rows.join(F.broadcast(heavy), "key", "left").withColumn(
        "item",
        F.when(F.col("parts").isNull(), F.struct(F.pmod("key", F.lit(cells)).alias("key"), F.lit(-1).cast("long").alias("part")))
        .otherwise(F.struct("key", part.alias("part"))),
    )
    sizes = items.groupBy("item").agg(*sums).orderBy("item").collect()
    placed = place(np.array([[r["size"], r["words"], r["rows"]] for r in sizes], float), shards)
    plan = docs.sparkSession.createDataFrame(
        [(tuple(r["item"]), s) for r, s in zip(sizes, placed, strict=True)], "item struct<key: long, part: long>, shard int"
    )
    dealt = items.join(F.broadcast(plan), "item").select("doc_id", "size", "text_crc32", "shard")
    return numbered(written(dealt, "shard-placed"), ["shard"], ["doc_id"], "slot")

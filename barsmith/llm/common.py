"""Pieces that several corpus operators share: written tables, numbering, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.session import new_run_dir

#: Code units that separate words: space, tab, line feed, vertical tab, form feed, return.
WORD = "[^\x20\x09-\x0d]+"


def written(rows: DataFrame, label: str) -> DataFrame:
    """The rows as a table in the cluster's shared checkpoint folder.

    Cuts the lineage: a later lost executor costs a read, not the whole computation.
    """
    path = f"{new_run_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number rows from 0 without gaps within each key, however many rows one key holds.

    A key's rows are dealt into cells by a hash of `order` (which must identify a row);
    cells are counted, and each row's number is its place in its cell after all cells before.
    `rows` is read twice and should be a written table.
    """
    cells = 4 * max(16, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys, "_cell")
        .agg(F.count("*").alias("_rows"))
        .select(*keys, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(*order)) - 1
    return (
        rows.withColumn("_place", within)
        .join(starts, [*keys, "_cell"])
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_cell", "_place", "_start")
    )


def components(links: DataFrame, label: str) -> DataFrame:
    """Connected components of undirected links (a, b): one row (node, component) per linked node.

    `component` is the smallest node reachable. Alternates large-star and small-star steps until
    every node points at its smallest one; each step is a map-side-combined minimum and a join
    of two exchanged tables, so a node with very many links is split by adaptive execution.
    """
    u, v = F.col("u"), F.col("v")
    edges = written(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), label
    )

    def state(rows: DataFrame):
        return rows.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    last = state(edges)
    while last[0]:
        both = edges.unionByName(edges.select(v.alias("u"), u.alias("v")))
        low = written(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low")), label)
        large = written(both.join(low, "u").where("v > u").select(v.alias("u"), F.col("low").alias("v")).distinct(), label)
        low = written(large.groupBy("u").agg(F.min("v").alias("low")), label)
        moved = large.join(low, "u").where("v != low").select(v.alias("u"), F.col("low").alias("v"))
        edges = written(moved.unionByName(low.withColumnRenamed("low", "v")).distinct(), label)
        now = state(edges)
        if now == last:
            break
        last = now
    stars = edges.select(u.alias("node"), v.alias("component"))
    return stars.unionByName(edges.select(v.alias("node"), v.alias("component")).distinct())

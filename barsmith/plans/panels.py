"""Load landed wide quote panels, download by download, into the bar store.

Downloads are applied in ``fetched_at`` order (ties by ``fetch_id``).  Each is
reshaped, cleaned and validated against every ticker named by the panel's
columns.  The first failing download stops the run: downloads before it are
loaded, it is reported ``failed`` and later ones ``skipped``, then the run
raises.

The sequential semantics are computed as one dataflow: every download is
validated by a single grouped aggregate, then the unseen keys of all passing
downloads before the failure are appended in one write, each new key taking
the values of the earliest download that carries it -- exactly what applying
them one after another would store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith import schema as S
from barsmith.operators.planning import clean_batch, new_rows
from barsmith.operators.quality import ValidationError, failure_message, rule_counts
from barsmith.operators.transform import wide_to_long
from barsmith.session import checkpoint_root
from barsmith.sources.store import BarStore

class PanelLoadFailed(ValidationError):
    def __init__(self, rule: str, message: str, report: DataFrame, fetch_id=None):
        super().__init__(rule, message, fetch_id)
        self.report = report


def earliest_version_per_key(rows: DataFrame) -> DataFrame:
    """For each (date, ticker), the row of the earliest download (fetched_at, fetch_id)."""
    w = Window.partitionBy(*S.KEY).orderBy("fetched_at", "fetch_id")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def load_quote_panels(spark: SparkSession, panel: DataFrame, store: BarStore) -> DataFrame:
    """:func:`load_panel_rows` of a wide panel that is a DataFrame."""
    return load_panel_rows(spark, wide_to_long(panel), store)


def load_panel_rows(spark: SparkSession, long: DataFrame, store: BarStore) -> DataFrame:
    """Validate and load every download of long panel rows; return the per-download report or raise.

    A download must bring a complete bar of every ticker that its panel names.

    Only the position of the first failing download reaches the driver; the
    per-download report is built in Spark, so its size never matters.
    """
    checkpoint_root(spark)
    batch = clean_batch(long, extra=["fetch_id", "fetched_at"]).checkpoint(eager=True)
    expected = long.groupBy("fetch_id", "ticker").agg(F.max("fetched_at").alias("fetched_at")).checkpoint(eager=True)
    downloads = expected.groupBy("fetch_id").agg(F.max("fetched_at").alias("fetched_at"))
    verdict = (
        downloads.join(
            rule_counts(batch.drop("fetched_at"), expected.drop("fetched_at"), ["fetch_id"]).select(
                "fetch_id", "rows", "failed_rule", "missing_tickers"
            ),
            "fetch_id",
            "left",
        )
        .withColumn("_order", F.struct("fetched_at", "fetch_id"))
        .checkpoint(eager=True)
    )
    first = verdict.where(F.col("failed_rule").isNotNull()).orderBy("_order").limit(1).collect()
    cut = first[0] if first else None
    if cut is None:
        before_cut, at_cut = F.lit(True), F.lit(False)
    else:
        cut_order = F.struct(
            F.lit(cut["fetched_at"]).cast("timestamp").alias("fetched_at"), F.lit(cut["fetch_id"]).cast("bigint").alias("fetch_id")
        )
        before_cut, at_cut = F.col("_order") < cut_order, F.col("_order") == cut_order

    passing = verdict.where(before_cut).select("fetch_id")
    candidates = batch.join(passing, "fetch_id", "left_semi").drop("volume_fractional")
    if store.exists():
        lo, n_candidates = candidates.agg(F.min("date"), F.count(F.lit(1))).first()
        candidates = new_rows(candidates, store.keys(lo)) if lo is not None else candidates
    fresh = earliest_version_per_key(candidates).checkpoint(eager=True)
    total = fresh.count()
    if store.exists():
        if total:
            store.append(fresh, total)
    elif total:
        store.create(fresh, total)
    counts = fresh.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_new"))

    status = F.when(before_cut, F.lit("loaded")).when(at_cut, F.lit("failed")).otherwise(F.lit("skipped"))
    report = verdict.join(counts, "fetch_id", "left").select(
        "fetch_id",
        "fetched_at",
        status.alias("status"),
        F.when(at_cut, F.col("failed_rule")).alias("failed_rule"),
        F.when(before_cut | at_cut, F.coalesce("rows", F.lit(0))).cast("bigint").alias("rows_clean"),
        F.when(before_cut, F.coalesce("_new", F.lit(0))).cast("bigint").alias("rows_new"),
    )
    if cut is not None:
        rule = cut["failed_rule"]
        raise PanelLoadFailed(rule, failure_message(rule, cut["missing_tickers"]), report, cut["fetch_id"])
    return report

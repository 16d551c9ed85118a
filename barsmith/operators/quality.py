"""The sixteen ordered bar-quality rules.

Rules 1-5 and 7-16 except 12 are row predicates; rule 6 counts (date, ticker)
values held by more than one row (NULL counts as a value); rule 12 is the set
difference expected tickers minus delivered tickers (exact text).  NaN is a
missing value, so floating columns are turned to NULL before any comparison,
and a comparison with a missing side never violates a rule.

A batch is judged alone or by group (per download, per extraction group), and
the counts are unpivoted to one row per rule.  Only the verdict -- a handful of
rows -- reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schema as S
from barsmith.functions.columns import nan_to_null
from barsmith.session import checkpoint_root


# How many missing tickers an error names; it counts the others.
MISSING_SHOWN = 20


class ValidationError(ValueError):
    """A batch broke a quality rule; ``rule`` names the first failing one."""

    def __init__(self, rule: str, message: str, group=None, report: DataFrame | None = None):
        super().__init__(message)
        self.rule = rule
        self.group = group
        self.report = report


def _nullified(df: DataFrame) -> DataFrame:
    """Bar fields with NaN turned into NULL (non-bar columns kept as they are)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for name in df.columns:
        if name in S.BAR_COLS and isinstance(types[name], (T.DoubleType, T.FloatType)):
            cols.append(nan_to_null(name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def row_rule_predicates() -> dict[int, Column]:
    """Row predicates by rule order, over NaN-free columns."""
    c = F.col
    return {
        1: c("ticker").isNull(),
        2: c("date").isNull(),
        3: c("close").isNull(),
        4: c("adj_close").isNull(),
        5: c("volume").isNull(),
        7: c("high") < c("low"),
        8: c("high") < c("open"),
        9: c("high") < c("close"),
        10: c("open") < c("low"),
        11: c("close") < c("low"),
        13: c("volume") < 0,
        14: c("open") <= 0,
        15: c("low") <= 0,
        16: c("adj_close") <= 0,
    }


def _wide_counts(
    batch: DataFrame, expected: DataFrame, group_cols: list[str], groups: DataFrame | None = None
) -> DataFrame:
    """One row per group with a column ``r<k>`` holding rule k's violations.

    Row rules are counted per group before the shuffle, so they send one row per task and group.
    Only (group, date, ticker) and a row count are shuffled by key, for repeated keys (rule 6); their
    totals per ticker, joined with the expected tickers, also give those without a bar (rule 12).
    """
    preds = {f"r{k}": p for k, p in row_rule_predicates().items()}
    if "volume_fractional" in batch.columns:
        preds["r0"] = F.col("volume_fractional")
    counts = batch.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in preds.items()]
    )
    per_key = batch.groupBy(*group_cols, "date", "ticker").agg(F.count(F.lit(1)).alias("_n"))
    per_ticker = per_key.groupBy(*group_cols, "ticker").agg(F.count_if(F.col("_n") > 1).alias("_repeated"))
    wanted = expected.select(*group_cols, "ticker").distinct().withColumn("_wanted", F.lit(True))
    absent = F.col("_wanted") & F.col("_repeated").isNull()
    keys = per_ticker.join(wanted, [*group_cols, "ticker"], "full").groupBy(*group_cols).agg(
        F.sum("_repeated").alias("r6"),
        F.count_if(absent).alias("r12"),
        F.slice(F.array_sort(F.collect_list(F.when(absent, F.col("ticker")))), 1, MISSING_SHOWN).alias("missing_tickers"),
    )
    more = F.array(F.concat(F.lit("and "), (F.col("r12") - MISSING_SHOWN).cast("string"), F.lit(" more")))
    keys = keys.withColumn("missing_tickers", F.when(F.col("r12") > MISSING_SHOWN, F.concat("missing_tickers", more)).otherwise(F.col("missing_tickers")))
    # Every group has at least one ticker, delivered or expected, except the one of an ungrouped, empty batch.
    wide = (keys if groups is None else groups.join(keys, group_cols, "left")).join(counts, group_cols, "left")
    return wide.na.fill({name: 0 for name in ["rows", "r6", "r12", *preds]})


def rule_counts(
    batch: DataFrame, expected: DataFrame, group_cols: list[str] | None = None
) -> DataFrame:
    """Wide per-group verdict.

    Columns: the group columns, ``rows``, ``r1`` .. ``r16`` (and ``r0``, the
    fractional-volume count, when the batch carries ``volume_fractional``),
    ``missing_tickers`` (the first few, and how many more there are) and ``failed_rule`` -- the first failing rule's name
    (``volume_not_whole`` first), or NULL when the batch passes.

    ``expected`` holds the expected tickers in a ``ticker`` column, plus the
    group columns when grouped.  Groups come from both sides, so an expected
    group with no rows at all still fails rule 12.
    """
    group_cols = list(group_cols or [])
    batch = _nullified(batch)
    if not group_cols:
        batch = batch.withColumn("_g", F.lit(0))
        expected = expected.withColumn("_g", F.lit(0))
        single = batch.sparkSession.range(1).select(F.lit(0).alias("_g"))
        wide = _wide_counts(batch, expected, ["_g"], single)
    else:
        wide = _wide_counts(batch, expected, group_cols)
    chain = None
    ordered = [(0, S.VOLUME_NOT_WHOLE)] if "r0" in wide.columns else []
    ordered += S.RULES
    for k, name in reversed(ordered):
        cond = F.col(f"r{k}") > 0
        chain = F.when(cond, F.lit(name)) if chain is None else F.when(cond, F.lit(name)).otherwise(chain)
    wide = wide.withColumn("failed_rule", chain)
    return wide.drop("_g") if not group_cols else wide


def rule_report(
    batch: DataFrame, expected: DataFrame, group_cols: list[str] | None = None
) -> DataFrame:
    """Long report: one row per group and rule with violations and first_failure."""
    group_cols = list(group_cols or [])
    wide = rule_counts(batch, expected, group_cols)
    rows = F.array(
        *[
            F.struct(
                F.lit(k).cast("int").alias("rule_order"),
                F.lit(name).alias("rule"),
                F.col(f"r{k}").cast("bigint").alias("violations"),
            )
            for k, name in S.RULES
        ]
    )
    first_order = F.least(*[F.when(F.col(f"r{k}") > 0, F.lit(k)) for k, _ in S.RULES])
    long = wide.select(*group_cols, first_order.alias("_first"), F.inline(rows))
    return long.select(
        *group_cols,
        "rule_order",
        "rule",
        "violations",
        F.coalesce(F.col("rule_order") == F.col("_first"), F.lit(False)).alias("first_failure"),
    )


def failure_message(rule: str, missing_tickers: list[str] | None = None) -> str:
    if rule == S.VOLUME_NOT_WHOLE:
        return "a bar has a fractional volume"
    if rule == "dq_missing_tickers":
        return f"{S.RULE_MESSAGES[rule]} {', '.join(missing_tickers or [])} ({rule})"
    return f"{S.RULE_MESSAGES[rule]} ({rule})"


def validate(batch: DataFrame, expected: DataFrame) -> DataFrame:
    """The report of one batch; raises an error that names the first failing rule and carries the report."""
    checkpoint_root(batch.sparkSession)
    report = rule_report(batch, expected).checkpoint()
    failed = report.where("first_failure").first()
    if failed:
        rule = failed["rule"]
        raise ValidationError(rule, failure_message(rule), report=report)
    return report


def violation_rows(feed: DataFrame) -> DataFrame:
    """Every feed row breaking a row rule, once per rule it breaks.

    Rule 6 marks every row whose (date, ticker) -- NULL included as a value --
    occurs on more than one row of its download.  Only keys are counted for it,
    and the few repeated ones joined back; the other rules need no shuffle.
    Rule 12 is not a row rule.  Values are reported as landed.
    """
    value_cols = ["open", "high", "low", "close", "adj_close", "volume"]
    key = ["fetch_id", "date", "ticker"]
    landed = feed.select(*key, *value_cols)
    # Landed values are kept in _row; the rule columns are the NaN-free copies.
    staged = landed.select(F.struct("*").alias("_row"), "date", "ticker", *[nan_to_null(c).alias(c) for c in value_cols])
    preds = row_rule_predicates()
    broken = F.array_compact(F.array(*[F.when(p, F.lit(k)) for k, p in preds.items()]))
    by_row = staged.select(F.explode(broken).alias("rule_order"), "_row.*")

    repeated = landed.groupBy(*key).count().where("count > 1").select(*[F.col(c).alias(f"_{c}") for c in key])
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    by_key = landed.join(repeated, same_key, "left_semi").select(F.lit(6).alias("rule_order"), "*")
    names = F.create_map(*[F.lit(x) for rule in S.RULES for x in rule])
    return by_row.unionByName(by_key).select("rule_order", names[F.col("rule_order")].alias("rule"), *key, *value_cols)


def rule_offenders(feed: DataFrame, rule_order: int) -> DataFrame:
    """Landed rows breaking one row rule (NaN counted as missing), as landed."""
    preds = row_rule_predicates()
    if rule_order not in preds:
        raise ValueError(f"rule {rule_order} is not a row rule")
    value_cols = [c for c in ["open", "high", "low", "close", "adj_close", "volume"] if c in feed.columns]
    staged = feed.select(
        *[F.col(c).alias(f"_raw_{c}") for c in feed.columns],
        *[c for c in ("date", "ticker") if c in feed.columns],
        *[nan_to_null(c).alias(c) for c in value_cols],
    )
    hit = staged.where(F.coalesce(preds[rule_order], F.lit(False)))
    return hit.select(*[F.col(f"_raw_{c}").alias(c) for c in feed.columns])


def duplicate_keys(batch: DataFrame) -> DataFrame:
    """(date, ticker) values -- NULL included as a value -- held by two or more rows."""
    return (
        batch.groupBy("date", "ticker")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def missing_tickers(batch: DataFrame, expected: DataFrame) -> DataFrame:
    """Expected tickers with no row in the batch (exact, case-sensitive match)."""
    return expected.select("ticker").distinct().join(
        batch.where(F.col("ticker").isNotNull()).select("ticker"), "ticker", "left_anti"
    )

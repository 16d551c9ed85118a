"""Quality rules for documents, in built-in Spark functions alone.

Two count rules (too few words; too many words in repeated three-word windows) come first. What
passes them is compared with references of each language: a histogram of character classes and
one of common words, by Jensen-Shannon distance. A reference is the mean histogram of the
documents of that language that pass the count rules. Copies count as one text there, or a text
repeated often enough would become its own reference. A document goes if it is far from every
language and long enough for its histogram to say so. Most words of any text are none of the common
ones, so even a text without a single common word is not very distant; the limit for words is a
share of that distance.
"""

from __future__ import annotations

from math import log2, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import written

#: Very frequent words of each language; the histogram has a bin for each, and one for all others.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for"],
    "de": ["der", "die", "und", "das", "nicht", "zu", "ist", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["el", "que", "y", "los", "se", "del", "las", "por"],
}
VOCABULARY = list(dict.fromkeys(w for words in COMMON_WORDS.values() for w in words))
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest distance from the nearest reference, and the fewest characters that are judged.
MAX_CLASS_DISTANCE, MIN_CHARS = 0.25, 200
#: Largest distance as a share of that of a text without common words, and the fewest words that are judged.
MAX_WORD_SHARE, MIN_JUDGED_WORDS = 0.7, 200

#: Of window hashes in order: each with its place, sorted so that equal windows are neighbours.
_RANKED = "array_sort(transform(windows, (h, i) -> struct(h AS h, i AS i)))"
#: Places of the windows that occur twice or more.
_TWICE = """array_sort(transform(
    filter(ranked, (x, k) -> get(ranked, k - 1).h <=> x.h OR get(ranked, k + 1).h <=> x.h), x -> x.i))"""
#: How many words those windows cover: three each, less what the one before covers already.
_COVERED = """aggregate(twice, struct(-3 AS last, 0L AS words),
    (a, i) -> struct(i AS last, a.words + least(3, i - a.last) AS words), a -> a.words)"""


def measured(docs: DataFrame) -> DataFrame:
    """One row per document: lang, counts, and histograms of character classes and common words.

    `sample` is the smallest hash of a three-word window: equal for copies, and for most near copies.
    """
    known = ", ".join(f"'{w}'" for w in VOCABULARY)
    size = {c: F.length(c) for c in ("text", "no_lower", "no_space", "no_upper", "no_digit", "rest")}
    # Each step removes one class of characters; the lengths that remain give the counts.
    steps = (
        docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("words", F.array_remove(F.split("text", r"[ \t-\r]+"), ""))
        .withColumn("no_lower", F.regexp_replace("text", "[a-z]+", ""))
        .withColumn("no_space", F.regexp_replace("no_lower", r"[ \t-\r]+", ""))
        .withColumn("no_upper", F.regexp_replace("no_space", "[A-Z]+", ""))
        .withColumn("no_digit", F.regexp_replace("no_upper", "[0-9]+", ""))
        .withColumn("rest", F.regexp_replace("no_digit", r"[!-/:-@\[-`{-~]+", ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
        .withColumn("common", F.expr(f"filter(transform(words, w -> lower(w)), w -> w IN ({known}))"))
        .withColumn("windows", F.expr("""CASE WHEN size(words) < 4 THEN CAST(array() AS ARRAY<BIGINT>) ELSE transform(
            sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])) END"""))
        .withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.expr(_RANKED)))
        .withColumn("twice", F.expr(_TWICE))
    )
    each = F.transform(F.array(*map(F.lit, VOCABULARY)), lambda w: F.size(F.filter("common", lambda x: x == w)))
    return steps.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        (size["text"] - size["no_lower"] + size["no_space"]).cast("long").alias("word_chars"),
        (size["no_digit"] - F.length(F.regexp_replace("no_digit", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(_COVERED), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(
            size["text"] - size["no_lower"], size["no_lower"] - size["no_space"], size["no_space"] - size["no_upper"],
            size["no_upper"] - size["no_digit"], size["no_digit"] - size["rest"], size["rest"],
        ).alias("classes"),
        F.concat(each, F.array(F.size("words") - F.size("common"))).alias("common"),
        F.array_min("windows").alias("sample"),
    )


def _shares(histogram: str) -> Column:
    total = F.aggregate(histogram, F.lit(0), lambda a, x: a + x)
    return F.when(total > 0, F.transform(histogram, lambda x: x / total))


def references(rows: DataFrame) -> dict[str, list[list[float]]]:
    """For each histogram, the mean shares of each known language that has documents (four at most).

    Documents with the same `sample` weigh as much as one.
    """
    bins = {"classes": 6, "common": len(VOCABULARY) + 1}
    shares = rows.where(F.col("lang").isin(*COMMON_WORDS)).select("lang", "sample", *(_shares(name).alias(name) for name in bins))

    def means() -> list[Column]:
        return [F.array(*(F.avg(F.col(name)[i]) for i in range(n))).alias(name) for name, n in bins.items()]

    found = shares.groupBy("lang", "sample").agg(*means()).groupBy("lang").agg(*means()).orderBy("lang").collect()
    return {name: [r[name] for r in found] for name in bins}


def distance(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 (equal) to 1 (nothing in common)."""

    def term(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    parts = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: term(p, (p + q) / 2) + term(q, (p + q) / 2))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def uncommon_distance(reference: list[float]) -> float:
    """Distance of a text without any common word from a reference of common words."""
    other = reference[-1]
    shared = log2(2 / (1 + other)) + (other * log2(2 * other / (1 + other)) if other else 0.0)
    return sqrt(max(0.0, (shared + 1 - other) / 2))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, base_failed, both distances and kept.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    class_distance, word_distance, kept. A null text has no words and fails. Documents without a
    known language are judged but add nothing to the references; those of a language without a word
    list are judged by their characters alone. If no document that passes the
    count rules has a known language, distances are null and only those rules decide. Other columns
    are ignored.
    """
    rows = written(measured(docs), "quality-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    known = references(rows.where(~failed))

    def gaps(name: str) -> Column:
        return F.array(*(distance(_shares(name), r) for r in known[name])).cast("array<double>")

    limits = F.array(*(F.lit(MAX_WORD_SHARE * uncommon_distance(r)) for r in known["common"])).cast("array<double>")
    chars = F.aggregate("classes", F.lit(0), lambda a, x: a + x)
    listed = F.col("lang").isNull() | F.col("lang").isin(*COMMON_WORDS)
    far = ((chars >= MIN_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) | (
        listed & (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.array_min(F.zip_with("word_gaps", limits, lambda gap, limit: gap - limit)) > 0)
    )
    return (
        rows.withColumns({"class_distance": F.array_min(gaps("classes")), "word_gaps": gaps("common")})
        .withColumns({"word_distance": F.array_min("word_gaps"), "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
        .drop("lang", "classes", "common", "sample", "word_gaps")
    )

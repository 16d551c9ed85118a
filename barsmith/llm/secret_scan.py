"""Secrets in documents, in built-in Spark functions alone.

Three kinds have a known form: assignments (`password = ...`), access keys and long hex strings.
Beyond these, long tokens are judged in two steps. First, a battery of tests looks for order. Each
token's encoding is inferred from its characters (hex, base32, base36, base64 or letters); a
chi-squared test of uniform use of that alphabet, a runs test and a test of serial correlation
follow, and for tokens of letters in both cases a test that they use both about equally often. A
token with order in it is a name.

Short names pass those tests, so the others need evidence as well: how much likelier a random draw
is than a name to give this token's letter pairs, digits and capitals. One over that ratio bounds the
chance that a name looks so random. A Benjamini-Hochberg procedure over all tokens of similar length
then bounds the share of names among the tokens called secrets, so the many short tokens do not set
the level for the few long ones, nor words that for tokens with digits.
"""

from __future__ import annotations

from collections import Counter
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.common import written

#: Kind, pattern, group whose length counts, fewest characters of that group.
KINDS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
]
RANDOM = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Encodings by the characters a token may use, smallest alphabet first.
ALPHABETS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("^[A-Za-z+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Words whose letter pairs stand for those of names: common in English and in code, then German, French, Spanish.
NAME_WORDS = """
account action active address after amount array average balance before block border buffer build button cache change
channel check class client close cluster code column command config content control count create current customer data
date default delete device document download driver element enable engine error event example export failure field file
filter folder format function global group handle height image import index input install invoice item key language layer
length level library limit line list local machine manager market maximum member memory message method mode model module
name network number object option order output package page parent password path pattern period picture point position
price process product profile project property query range record region remote report request reset result return
schedule schema search section security select server service session setting size source space standard state status
storage stream string style system table target text thread title token type unit update upload user value vector
version view window worker write the and that with this from have which their would
nicht werden wurde zeit haben jahr wieder schon gehen dans une nous vous avec tout cette plus los que por con para como
""".split()
#: Two neighbouring characters, and how often the second is such a character in names.
DIGIT_AFTER_LETTER, DIGIT_AFTER_DIGIT, UPPER_AFTER_LOWER, UPPER_AFTER_UPPER = 0.06, 0.7, 0.15, 0.35
#: Largest p-value of the battery that means order.
ORDER = 0.001
#: Largest expected share of names among the tokens called secrets.
FALSE_SHARE = 0.05
#: Upper ends of the length classes; longer tokens make a last class.
LENGTHS = [24, 32, 48, 96]
SPANS = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
MASK = "[SECRET]"


def _matches(kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """Matches with their places, which follow from the lengths of the text between them."""
    found, counted = (F.regexp_extract_all("text", F.lit(pattern), F.lit(g)) for g in (0, group))
    matches = F.zip_with(found, counted, lambda f, c: F.struct(f.alias("value"), F.length(c).alias("counted")))
    pieces = F.zip_with(
        F.split("text", pattern, -1), matches,
        lambda gap, m: F.struct(F.length(gap).alias("gap"), m.value.alias("value"), m.counted.alias("counted")),
    )

    def step(a: Column, m: Column) -> Column:
        start = a.at + m.gap
        end = start + F.length(m.value)
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), m.value.alias("value")
        )
        spans = F.when(m.counted >= least, F.array_append(a.spans, span)).otherwise(a.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(SPANS)
    zero = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.col("text").rlike(pattern), F.aggregate(pieces, zero, step, lambda a: a.spans)).otherwise(none)


def _normal_tail(z: Column) -> Column:
    """P(|Z| > z) of a standard normal, to about three digits."""
    return 2 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def randomness(tokens: DataFrame) -> DataFrame:
    """Adds p_value to rows with a `value`: small if it isn't a uniform random draw of its alphabet."""
    alphabet = F.lit(ALPHABETS[-1][1])
    for pattern, letters in reversed(ALPHABETS[:-1]):
        alphabet = F.when(F.col("value").rlike(pattern), F.lit(letters)).otherwise(alphabet)
    rows = (
        tokens.withColumn("alphabet", alphabet)
        .withColumn("codes", F.expr("""transform(sequence(1, length(value)),
            i -> instr(alphabet, translate(substring(value, i, 1), '-_', '+/')) - 1)"""))
        .withColumns({"n": F.size("codes").cast("double"), "m": F.length("alphabet").cast("double")})
        .withColumn("squares", F.expr("""aggregate(transform(sequence(0, length(alphabet) - 1),
            k -> size(filter(codes, c -> c = k))), 0L, (a, x) -> a + x * x)"""))
        .withColumn("high", F.expr("CAST(size(filter(codes, c -> 2 * c >= m)) AS DOUBLE)"))
        .withColumn("changes", F.expr("""size(filter(codes,
            (c, i) -> i > 0 AND (2 * c >= m) != (2 * get(codes, i - 1) >= m)))"""))
        .withColumn("lagged", F.expr("""aggregate(transform(slice(codes, 2, size(codes)),
            (c, i) -> (c - (m - 1) / 2) * (codes[i] - (m - 1) / 2)), 0D, (a, x) -> a + x)"""))
    )
    n, m, runs = F.col("n"), F.col("m"), 2 * F.col("high") * (F.col("n") - F.col("high")) / F.col("n") + 1
    uneven = (F.col("squares") * m / n - n - (m - 1)) / F.sqrt(2 * (m - 1) * (1 - 1 / n))
    spread = F.sqrt(F.greatest((runs - 1) * (runs - 2) / (n - 1), F.lit(1e-6)))
    serial = F.col("lagged") / ((m * m - 1) / 12) / F.sqrt(n - 1)
    upper, lower = (F.length(F.regexp_replace("value", f"[^{case}]+", "")) for case in ("A-Z", "a-z"))
    lettered = ~F.col("value").rlike("[0-9]") & (upper > 0) & (lower > 0)
    tails = [
        F.when(uneven > 0, _normal_tail(uneven) / 2).otherwise(0.5),
        _normal_tail(F.abs(F.col("changes") + 1 - runs) / spread),
        _normal_tail(F.abs(serial)),
        F.when(lettered, _normal_tail(F.abs(upper - lower) / F.sqrt(F.greatest(upper + lower, F.lit(1))))).otherwise(1.0),
    ]
    tests = F.when(lettered, 4).otherwise(3)
    return rows.withColumn("p_value", F.least(F.lit(1.0), tests * F.least(*tails))).select(*tokens.columns, "p_value")


def pair_odds(smoothing: float = 8.0) -> list[float]:
    """For each pair of letters, aa to zz: log of how much likelier the second is in a random draw than in a name."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    share = {b: (1 + sum(w.count(b) for w in NAME_WORDS)) / (26 + sum(map(len, NAME_WORDS))) for b in letters}
    pairs = Counter(pair for w in NAME_WORDS for pair in zip(w, w[1:], strict=False))
    firsts = Counter(a for w in NAME_WORDS for a in w[:-1])
    return [
        log((firsts[a] + smoothing) / (pairs[a, b] + smoothing * share[b]) / 26) for a in letters for b in letters
    ]


def evidence(value: Column) -> Column:
    """Log of how much likelier a random draw of its alphabet is to give this token than a name is."""
    odds, codes = F.lit(pair_odds()), F.transform(F.split(F.lower(value), ""), lambda c: F.ascii(c) - 97)

    def pair(c: Column, i: Column, codes: Column) -> Column:
        before = F.get(codes, i)
        return F.when(c.between(0, 25) & before.between(0, 25), F.get(odds, 26 * before + c)).otherwise(0.0)

    # The one-element array lets the codes be named, so that they are computed once.
    spelled = F.get(F.transform(F.array(codes), lambda codes: F.aggregate(
        F.transform(F.slice(codes, 2, F.size(codes)), lambda c, i: pair(c, i, codes)), F.lit(0.0), lambda a, x: a + x)), F.lit(0))
    hexadecimal, both = value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), value.rlike("[a-z]") & value.rlike("[A-Z]")
    digit = F.when(hexadecimal, 10 / 16).when(value.rlike("^[A-Z2-7]+$"), 6 / 32).when(both, 10 / 62).otherwise(10 / 36)
    digit = F.when(value.rlike("[0-9]"), digit).otherwise(0.0)

    def steps(first: str, second: str, other: str, share: float, drawn: Column) -> Column:
        """Evidence of all neighbours where the first is given, and the second is of one kind or the other."""
        yes, no = (F.regexp_count(value, F.lit(f"[{first}](?=[{x}])")) for x in (second, other))
        return F.when(yes > 0, yes * F.log(drawn / share)).otherwise(0.0) + no * F.log((1 - drawn) / (1 - share))

    half = F.lit(0.5)
    cases = steps("a-z", "A-Z", "a-z", UPPER_AFTER_LOWER, half) + steps("A-Z", "A-Z", "a-z", UPPER_AFTER_UPPER, half)
    return (
        spelled
        + steps("A-Za-z", "0-9", "A-Za-z", DIGIT_AFTER_LETTER, digit)
        + steps("0-9", "0-9", "A-Za-z", DIGIT_AFTER_DIGIT, digit)
        + F.when(both, cases).otherwise(0.0)
        # A hex digit is one of six letters, not of 26.
        + F.when(hexadecimal, F.regexp_count(value, F.lit("[A-Za-z](?=[A-Za-z])")) * log(26 / 6)).otherwise(0.0)
    )


def secret_levels(judged: DataFrame) -> DataFrame:
    """For each length class, the least evidence of a secret (Benjamini-Hochberg), in twentieths of a power of ten.

    Works on counts of tokens by evidence, so a class of any size is a few hundred rows. A class without
    secrets has no row.
    """
    bins = judged.groupBy("length_class", "bin").agg(F.count("*").alias("rows"))
    up_to = F.sum("rows").over(Window.partitionBy("length_class").orderBy(F.desc("bin")))
    every = F.sum("rows").over(Window.partitionBy("length_class"))
    level = F.pow(F.lit(10.0), -F.col("bin") / 20)
    kept = bins.select("length_class", "bin", level.alias("level"), (up_to / every * FALSE_SHARE).alias("allowed"))
    return kept.where("level <= allowed").groupBy("length_class").agg(F.min("bin").alias("least"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and its spans, sorted by start and then kind.

    A span has start, rank, end (code points, end exclusive) and kind: assign, access, hex or random.
    Spans of different kinds may overlap, but random ones overlap none of the others. A null or
    empty text has no spans. Repeated rows each have their own. Other columns are ignored.
    """
    known = F.array_sort(F.concat(*(F.col(kind) for kind, *_ in KINDS)))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        *(_matches(kind, rank, *rest).alias(kind) for rank, (kind, *rest) in enumerate(KINDS)),
        _matches("random", len(KINDS), RANDOM, 0, 20).alias("random"),
    )
    rows = written(rows.select("doc_id", known.alias("known"), "random", F.monotonically_increasing_id().alias("row")), "secret-spans")
    tokens = (
        rows.where(F.size("random") > 0)
        .select("row", "known", F.explode("random").alias("span"))
        .where(~F.exists("known", lambda k: (k.start < F.col("span.end")) & (k.end > F.col("span.start"))))
        .select("row", "span", F.col("span.value").alias("value"))
        .where(F.col("value").rlike("[A-Za-z]"))
    )
    digits = F.col("value").rlike("[0-9]")
    length_class = sum((F.length("value") > top).cast("int") for top in LENGTHS) + F.when(digits, 0).otherwise(len(LENGTHS) + 1)
    found = F.when(F.col("p_value") > ORDER, F.greatest(evidence(F.col("value")), F.lit(0.0))).otherwise(0.0)
    judged = randomness(tokens).select("row", "span", length_class.alias("length_class"), F.floor(found * 20 / log(10)).alias("bin"))
    judged = written(judged, "secret-tokens")
    secret = judged.join(secret_levels(judged), "length_class").where("bin >= least")
    added = secret.groupBy("row").agg(F.collect_set("span").alias("added"))
    spans = F.array_sort(F.concat("known", F.coalesce("added", F.array().cast(SPANS))))
    shown = F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.rank.alias("rank"), s.end.alias("end"), s.kind.alias("kind")))
    return rows.join(added, "row", "left").select("doc_id", shown.alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by a mask; all columns, and texts without secrets, stay."""
    # Spans follow from the text, so it identifies them; ids may be null or repeated.
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    found = find_secrets(docs.select(key.alias("doc_id"), "text")).where(F.size("spans") > 0)
    found = found.select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans")).dropDuplicates(["_doc"])

    def step(a: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), a.at + 1, s.start - a.at)
        parts = F.when(s.start < a.at, a.parts).otherwise(F.concat(a.parts, F.array(before, F.lit(MASK))))
        return F.struct(F.greatest(a.at, s.end).alias("at"), parts.alias("parts"))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        "_spans", zero, step, lambda a: F.concat(F.array_join(a.parts, ""), F.substring(F.col("text"), a.at + 1, F.length("text")))
    )
    joined = docs.join(found, key == F.col("_doc"), "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked)).select(*docs.columns)

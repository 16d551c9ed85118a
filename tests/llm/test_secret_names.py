"""Names with numbers and random keys, all made up for the test, and told apart by the secret scan."""

import random
import string

import pytest

from barsmith.llm import secret_scan

#: None of these words is among those the scan learns from.
WORDS = """harvest kitchen violin planet tunnel squirrel orbit mortgage velocity grammar picnic surgery whistle ceramic
    fixture dolphin kerosene bracket scholar pigment voucher glacier hammock journey lantern mustard nectar oxygen puzzle
    quarry rhubarb saddle trophy umpire vaccine walnut yogurt zipper beacon crystal""".split()
BASE36, BASE62 = string.ascii_lowercase + string.digits, string.ascii_letters + string.digits


def name(rng, style):
    words = rng.sample(WORDS, 3)
    while sum(map(len, words)) < 20:
        words.append(rng.choice(WORDS))
    joined = {"camel": "".join(map(str.title, words)), "flat": "".join(words), "snake": "_".join(words)}[style]
    return joined + str(rng.choice([rng.randint(1, 99), rng.randint(1990, 2030), rng.randint(10**4, 10**6)]))


def flagged(spark, tokens):
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(tokens)], "doc_id long, text string")
    return {tokens[r["doc_id"]] for r in secret_scan.find_secrets(docs).collect() if r["spans"]}


@pytest.mark.parametrize("keys", [600, 60])
def test_keys_are_found_and_names_are_left_alone(spark, keys):
    rng = random.Random(keys)
    names = {style: [name(rng, style) for _ in range(400)] for style in ("camel", "flat", "snake")}
    drawn = {
        letters: ["".join(rng.choices(letters, k=rng.randint(20, 40))) for _ in range(keys)] for letters in (BASE36, BASE62)
    }
    found = flagged(spark, [t for tokens in [*names.values(), *drawn.values()] for t in tokens])
    for style, tokens in names.items():
        assert len(found & set(tokens)) < 0.05 * len(tokens), style
    for letters, tokens in drawn.items():
        assert len(found & set(tokens)) >= 0.9 * len(tokens), letters


def test_repeated_ids_keep_their_own_spans(spark):
    key = "q7Zk2LxV9bTn4WcR8mHs"
    docs = spark.createDataFrame([(1, f"see {key} here"), (1, "nothing"), (None, key), (None, None)], "doc_id long, text string")
    rows = [(r["doc_id"], [(s["start"], s["end"]) for s in r["spans"]]) for r in secret_scan.find_secrets(docs).collect()]
    assert sorted(rows, key=str) == sorted([(1, [(4, 24)]), (1, []), (None, [(0, 20)]), (None, [])], key=str)
    masked = sorted(r["text"] or "" for r in secret_scan.mask_secrets(docs).collect())
    assert masked == ["", "[SECRET]", "nothing", "see [SECRET] here"]

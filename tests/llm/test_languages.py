"""Language labels: exact against all labellings, and accurate on held-out and mixed texts made up for the test."""

import itertools
import random

import numpy as np

from barsmith.llm import languages as L

SYLLABLES = {"xa": "ka ru mi to ne sha".split(), "yb": "wor lth eng str ick ough".split(), "zc": "дом ста при вет ков".split()}
SCHEMA = "doc_id long, text string, lang string, score string, found int"


def prose(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_labels_are_the_likeliest_of_all():
    rng = np.random.default_rng(4)
    for _ in range(60):
        lengths = rng.integers(0, 6, 4)
        scores = rng.normal(size=(lengths.sum(), 3)) * 3
        got, at = L.label_words(scores, lengths, 2.0), 0
        for n in lengths:
            part = scores[at : at + n]

            def worth(labels):
                return sum(part[k, x] for k, x in enumerate(labels)) - 2.0 * sum(a != b for a, b in zip(labels, labels[1:], strict=False))

            best = max(worth(x) for x in itertools.product(range(3), repeat=int(n)))
            assert abs(worth(tuple(got[at : at + n])) - best) < 1e-9
            at += n


def test_documents_and_spans(spark):
    rng = random.Random(3)
    known = [(i, prose(lang, rng.randint(5, 60), rng), lang, "s", 1) for i, lang in enumerate(sorted(SYLLABLES) * 40)]
    odd = [None, "", " 12 ½ !?", "中文", "k", prose("xa", 300_000, rng), prose("xa", 90, rng) + " " + prose("yb", 40, rng)]
    tested = [(1000 + i, prose(lang, 8, rng), lang, None, None) for i, lang in enumerate(sorted(SYLLABLES) * 30)]
    docs = spark.createDataFrame([*tested, *[(i, t, "yb", None, None) for i, t in enumerate(odd)]], SCHEMA).repartition(2)
    labelled = spark.createDataFrame([*known, (9, None, "xa", "", 1), (9, "text", None, "", 1)], SCHEMA)
    got = {r["doc_id"]: r for r in L.languages(docs, labelled).collect()}
    assert len(got) == len(tested) + len(odd)
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang, *_ in tested]) > 0.95
    assert [got[i]["lang_pred"] for i in range(7)][:3] == ["und"] * 3 and got[3]["lang_pred"] in SYLLABLES and got[5]["lang_pred"] == "xa"
    assert got[6]["lang_pred"] == "xa" and got[6]["n_spans"] == 2 and 0.5 < got[6]["score"] < 1
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert L.languages(docs.limit(0), labelled).count() == 0
    assert {r["lang_pred"] for r in L.languages(docs.limit(3), labelled.limit(0)).collect()} == {"und"}

    model = L.learn(labelled)
    parts = [prose(lang, 12, rng) for lang in ("yb", "zc", "xa")]
    found = L.spans(", ".join(parts), model)
    assert [lang for *_, lang in found] == ["yb", "zc", "xa"]
    assert all(abs(start - sum(len(p) + 2 for p in parts[:k])) < 12 for k, (start, *_) in enumerate(found))

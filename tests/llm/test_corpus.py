"""Corpus operators against direct computations on small made-up texts, secrets and vectors included."""

import base64
import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from barsmith.llm import bpe, classifier, embeddings, packing, quality_rules, secret_scan, sharding, simhash, toxicity, warc

rng = random.Random(5)
PROSE = " ".join(rng.choice("the of and to in river stone walks under bright morning sky".split()) for _ in range(300))
ACCESS = "AKIA" + "Z7Q2M4X8K1P9W3R5"  # made up for the test, like all secrets below
TEXTS = [
    None, "", " \n\t ", "one", "One", "two words", "a b c d", "a b c d a b c d", PROSE, PROSE, PROSE + " end", PROSE.upper(),
    "same line\nsame line\n\nother", "ümläut — ñandú 日本語 \U0001f600 é", "x" * 5000, f"{ACCESS} and token: abc, secret = 'hunter2222'",
    "key 9f8e7d6c5b4a39281706f5e4d3c2b1a0 of <|endoftext|> text", "word " * 4000, "id rT9vXk2LqZ8wPb4NcY6hGd1Mf3Js end",
]
SCHEMA = "doc_id long, text string, lang string, source string, label int, component_id int, key int, print int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(3 * i, t, "en", None, 1, 2, 3, 4) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def spec():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/word_bpe_49k.json") as f:
        return f.read()


def by_id(rows, key="doc_id"):
    out = {r[key]: r for r in rows.collect()}
    assert len(out) == rows.count()
    return out


def smallest_reachable(ids, linked):
    low = dict(zip(ids, ids, strict=True))
    for _ in ids:
        for i in ids:
            low[i] = min(low[j] for j in ids if j == i or linked(i, j))
    return low


def test_simhash_groups_match_all_pairs(docs):
    def direct(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    prints = {3 * i: direct(t) for i, t in enumerate(TEXTS)}
    groups = smallest_reachable(list(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = by_id(simhash.near_duplicates(docs))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_anchors_meet_all_prints_within_three_bits():
    base = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 300)
    for bits in range(4):
        near = base.copy()
        for k in range(len(near)):
            for bit in rng.sample(range(64), bits):
                near[k] ^= np.int64(np.uint64(1 << bit).view(np.int64))
        row, at, resident = simhash.anchors(base)
        homes = set(zip(row[resident], at[resident], strict=True))
        row, at, _ = simhash.anchors(near)
        assert {r for r, a in zip(row, at, strict=True) if (r, a) in homes} == set(range(len(base)))


def test_linked_prints_are_all_pairs_within_three_bits_once(spark):
    """Made-up fingerprints: chains of one to five flipped bits from a few starts, 0 and all ones included."""
    prints = {0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))}
    for start in list(prints):
        for bits in (1, 1, 2, 2, 3, 3, 3, 4, 5):
            prints.add(start ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "print long")
    for most in (3, 1):
        near = sorted((a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= most)
        assert sorted((r["a"], r["b"]) for r in simhash.linked_fingerprints(rows, most).collect()) == near


def test_quality_counts_and_verdicts(docs):
    got = by_id(quality_rules.quality_verdicts(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often, covered = Counter(windows), set()
        for k, w in enumerate(windows):
            covered |= {k, k + 1, k + 2} if often[w] > 1 else set()
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        row = got[3 * i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (row["kept"] and row["base_failed"])
    assert quality_rules.quality_verdicts(docs.limit(0)).count() == 0


def made_up_prose(words, n=300, common=0.4):
    """Random words, a share of them common English ones."""
    return " ".join(rng.choice(quality_rules.COMMON_WORDS["en"] if rng.random() < common else words) for _ in range(n))


def test_long_texts_without_common_words_are_rejected(spark):
    """All texts are made up; the last has the same letters and lengths of words, but no common ones."""
    words = [a + b for a in ("river", "stone", "bri", "morn", "wal", "fie") for b in ("ly", "ing", "ed", "s", "ton", "er", "ness")]
    texts = [made_up_prose(words) for _ in range(20)] + [made_up_prose([*words, "ox", "elk", "hay"], common=0)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = by_id(quality_rules.quality_verdicts(docs))
    assert not any(r["base_failed"] or r["class_distance"] > quality_rules.MAX_CLASS_DISTANCE for r in got.values())
    assert [i for i, r in got.items() if not r["kept"]] == [20]


def test_prose_of_unlisted_languages_is_kept(spark):
    """Made-up sentences of everyday words; only those of a known language can be told from junk."""
    italian = "il treno parte ogni mattina alle otto dalla stazione vicino al mercato dove mia sorella compra pane fresco e frutta".split()
    polish = "pociąg odjeżdża codziennie rano ze stacji obok rynku gdzie moja siostra kupuje świeży chleb i owoce na śniadanie".split()
    rows = [(i, made_up_prose([f"word{chr(97 + k)}" for k in range(26)]), "en") for i in range(5)]
    for i, (words, lang) in enumerate([(italian, "it"), (polish, "pl"), (italian, None)], len(rows)):
        rows.append((i, " ".join(rng.choice(words) for _ in range(400)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = by_id(quality_rules.quality_verdicts(docs))
    assert [got[i]["kept"] for i in range(8)] == [True] * 7 + [False]


def test_repeated_junk_does_not_become_the_reference(spark):
    """All texts are made up: prose, copies of one junk text, and near copies of it with one other word."""
    junk = [f"#{rng.randrange(10**6)}%{rng.randrange(10**6)}" for _ in range(120)]
    near = [" ".join([*junk[:k], f"@{k}", *junk[k + 1 :]]) for k in range(40)]
    words = ["river", "stone", "morning", "walks", "field", "bright", "letter", "winter", "garden", "paper", "window"]
    texts = [made_up_prose(words) for _ in range(40)] + [" ".join(junk)] * 60 + near
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    got = by_id(quality_rules.quality_verdicts(docs))
    assert not any(r["base_failed"] for r in got.values())
    assert {i for i, r in got.items() if r["kept"]} == set(range(40))


def test_secrets_are_found_and_masked(docs):
    got = {i: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for i, r in by_id(secret_scan.find_secrets(docs)).items()}
    at = {t: 3 * i for i, t in enumerate(TEXTS)}
    keyed, long_hex, loose = TEXTS[15], TEXTS[16], TEXTS[18]
    assert got[at[keyed]] == [("access", 0, 20), ("assign", keyed.index("secret"), len(keyed) - 1)]
    assert got[at[long_hex]] == [("hex", 4, 36)]
    assert got[at[loose]] == [("random", 3, len(loose) - 4)]
    assert sum(map(len, got.values())) == 4
    masked = by_id(secret_scan.mask_secrets(docs))
    assert masked[at[long_hex]]["text"] == "key [SECRET] of <|endoftext|> text"
    assert masked[at[PROSE]]["text"] == PROSE and masked[0]["text"] is None and masked[0]["key"] == 3


def test_random_letters_are_secrets_and_long_words_are_not(spark):
    """The keys are made up for the test; a few of them may look ordered by chance."""
    keys = ["".join(rng.choices(string.ascii_letters, k=k)) for k in range(20, 60)]
    words = [
        "Donaudampfschifffahrtsgesellschaft", "Geschwindigkeitsbegrenzung", "Anticonstitutionnellement", "Electroencefalografista",
        "Jean-Baptiste-Emmanuel", "AbstractSingletonProxyFactoryBean", "getElementsByTagNameAndClass", "/Users/Shared/Documents",
        "counterrevolutionaries", "INTERNATIONALIZATION",
    ]
    docs = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate(keys + words)], "doc_id long, text string")
    found = {i for i, r in by_id(secret_scan.find_secrets(docs)).items() if r["spans"]}
    assert len(found) >= 0.9 * len(keys) and max(found) < len(keys)


def test_tokens_match_the_tokenizer(docs, spec):
    tokenizer = bpe.Tokenizer.from_str(spec)
    got, plain = by_id(bpe.round_trip(docs, spec)), by_id(bpe.encode(docs, spec))
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert plain[3 * i]["ids"] == ids and got[3 * i]["n_tokens"] == len(ids)
        assert got[3 * i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[3 * i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_packed_sequences_are_full_and_gapless(docs, spec):
    rows = packing.pack_documents(docs, spec, 64).collect()
    tokenizer = bpe.Tokenizer.from_str(spec)
    assert sum(r["length"] for r in rows) == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1
    assert packing.pack_documents(docs.limit(0), spec).count() == 0


def test_sweep_equals_best_fit_of_single_items():
    counts = {length: rng.randrange(1, 40) for length in rng.sample(range(1, 101), 60)}
    bins: list[int] = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        tightest = min((k for k, b in enumerate(bins) if b + length <= 100), key=lambda k: -bins[k], default=None)
        if tightest is None:
            bins.append(length)
        else:
            bins[tightest] += length
    used = Counter()
    for length, first, last, sequence, copies, _ in packing.sweep(counts, 100):
        counts[length] -= last - first + 1
        for k in range(last - first + 1):
            used[sequence + k // copies] += length
    assert not any(counts.values())
    assert sorted(used.values()) == sorted(bins)


def test_shards_are_balanced_and_keep_copies_together(spark, docs):
    got = by_id(sharding.shard(docs, 4))
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        assert (got[3 * i]["size"], got[3 * i]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    many = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'one text', repeat(concat('t', id DIV 2), 9)) AS text")
    rows = sharding.shard(many, 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in rows.groupby("shard")["slot"])


def test_equal_texts_that_fit_stay_in_one_shard(spark):
    copies = [(i, "the same text, " * 20) for i in range(40)]  # a fifth of the bytes of a shard, a third of its rows
    others = [(100 + i, f"other {i} " * 100) for i in range(330)]
    rows = sharding.shard(spark.createDataFrame(copies + others, "doc_id long, text string"), 4).toPandas()
    assert rows[rows["doc_id"] < 100]["shard"].nunique() == 1
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.mean()


def test_large_ids_beside_null_ones_stay_exact(spark, spec, workdir):
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, "a b c"), (None, "d e"), (large + 2, None)], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in packing.pack_documents(docs, spec).collect()} == {large, None, large + 2}
    pages = [(large, "http://a.example", "same"), (large + 2, None, "same"), (None, None, "same"), (5, None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    got = {r["page_id"]: r["refers_to"] for r in warc.read_archives(warc.write_archives(table, workdir)).collect()}
    assert got == {large: large + 2, large + 2: None, None: None, 5: None}


def test_segments_take_linear_time():
    apart = [(400 * k, 3.0) for k in range(300_000)]
    assert len(toxicity.segments(apart)) == len(apart)


def test_embedding_links_match_all_pairs(spark):
    noise = np.random.default_rng(3)
    centres = noise.normal(size=(12, 20))
    vectors = [(c + noise.normal(size=20) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.4)]
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20]
    rows = [(i, v, i) for i, v in enumerate([*odd, *vectors])]
    got = by_id(embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id int")), "vec_id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    ids = range(len(odd), len(rows))
    low = smallest_reachable(list(ids), lambda i, j: close[i - len(odd), j - len(odd)])
    for i in range(len(rows)):
        links = close[i - len(odd)].sum() - 1 if i >= len(odd) else 0
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (links, low.get(i, i), low.get(i, i) == i)


def test_vectors_are_stored_once_whatever_their_neighbours(spark, monkeypatch):
    """Several chunks give the links of all pairs, and no table holds a vector more than once."""
    monkeypatch.setattr(embeddings, "CHUNK", 40)
    stored, write = {}, embeddings.written

    def counted(rows, label):
        stored[label] = write(rows, label)
        return stored[label]

    monkeypatch.setattr(embeddings, "written", counted)
    noise = np.random.default_rng(4)
    centres = noise.normal(size=(15, 16))
    vectors = np.array([c + noise.normal(size=16) * s for c in centres for s in np.linspace(0, 0.5, 12)])
    got = by_id(embeddings.near_duplicates(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")), "vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    low = smallest_reachable(list(range(len(vectors))), lambda i, j: close[i, j])
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(len(vectors))] == [(close[i].sum() - 1, low.get(i, i)) for i in range(len(vectors))]
    chunks = stored["vector-chunks"].collect()
    assert len(chunks) == 5
    assert sum(len(r["vectors"]) for r in chunks) == vectors.nbytes
    assert not [label for label, rows in stored.items() if "vector" in rows.columns]


def test_archives_read_back_and_store_copies_once(spark, workdir):
    html = ["<p>same</p>", None, "<p>same</p>", "", "<p>é\r\n\r\nWARC/1.1</p>", "<p>same</p>"]
    urls = ["http://a.example/x", None, "http://a.example/\r\nö", "", "u", "v"]
    pages = spark.createDataFrame([(i, u, h, 0) for i, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id long, url string, html string, first int")
    index = warc.write_archives(pages, workdir)
    got = by_id(warc.read_archives(index), "page_id")
    for i, text in enumerate(html):
        data = (text or "").encode()
        last = max(k for k, other in enumerate(html) if (other or "") == (text or ""))
        row = got[i]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if i == last else ("revisit", last))
    for r in index.collect():
        assert warc.seek_table(r["bundle"])[r["frame"]] == (r["frame_at"], r["frame_bytes"])
        record = warc.read_frame(r["bundle"], r["frame_at"], r["frame_bytes"])[r["at"] : r["at"] + r["bytes"]]
        ((head, _, _),) = warc.parse(record)
        assert head["WARC-Record-ID"] == f"<urn:page:{r['page_id']}>"


def test_segments_are_the_maximal_ones():
    """Every segment is found by taking the best one and searching on both sides of it."""

    def best_first(values, start):
        sums = [(sum(values[i:j]), -(j - i), i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
        if not sums or max(sums)[0] <= 1e-9:
            return []
        total, _, i, j = max(sums)
        return [*best_first(values[:i], start), (start + i, start + j - 1, round(total, 6)), *best_first(values[j:], start + j)]

    for _ in range(50):
        scored = {k: rng.choice([0.07, 0.31, 1.13, 2.17, -0.53]) + k / 1000 for k in rng.sample(range(30), 9)}
        values = [scored.get(k, -toxicity.COST) for k in range(30)]
        got = [(i, j, round(s, 6)) for i, j, s in toxicity.segments(sorted(scored.items()))]
        assert got == best_first(values, 0)


def test_classifiers_separate_held_out_texts(spark):
    """Made-up corpora: insults mark toxic texts, shouting marks poor ones."""
    words = PROSE.split()

    def text(i):
        own = [rng.choice(words) + rng.choice("abcdefgh") for _ in range(rng.randrange(40, 200))]
        if i % 2:
            own[7:7] = ["dolt", "knave", "dolt"]
        return " ".join(own).upper().replace(" ", "!! ") if i % 3 == 0 else " ".join(own)

    rows = [(i, text(i) if i < 600 else None, i % 2, int(i % 3 != 0)) for i in range(602)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    known, held = docs.where("doc_id < 400"), [i for i in range(400, 600)]
    toxic = by_id(toxicity.toxicity_scores(docs, known.select("doc_id", "toxic")))
    good = by_id(classifier.quality_scores(docs, known.select("doc_id", "quality")))
    assert np.mean([(toxic[i]["score"] >= 0.7) == i % 2 for i in held]) > 0.97
    assert np.mean([(good[i]["score"] >= 0.3) == (i % 3 != 0) for i in held]) > 0.97
    assert toxic[600]["score"] < 0.7 and 0 <= good[600]["score"] <= 1
    assert {r["score"] for r in toxicity.toxicity_scores(docs, known.limit(0)).collect()} == {0.0}
    assert {r["score"] for r in classifier.quality_scores(docs, known.limit(0)).collect()} == {0.5}


def test_documents_without_id_pass_the_stages(spark, workdir):
    """Made-up texts, all but the first without doc_id: two clean ones, one of them with an invented key, and a short one."""
    words = [a + b for a in ("river", "stone", "bri", "morn", "wal", "fie") for b in ("ly", "ing", "ed", "s", "ton", "er", "ness")]
    texts = [made_up_prose(words), made_up_prose(words), f"{made_up_prose(words)} {ACCESS}", "too short"]
    rows = [(None if i else 1, t, "en", len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, workdir)
    got = {(r["doc_id"], r["text"]) for r in docs.collect()}
    assert got == {(1, texts[0]), (None, texts[1]), (None, texts[2].replace(ACCESS, "[SECRET]"))}


def test_repeated_rows_are_masked_once_and_dropped(spark, workdir):
    """The key is made up."""
    text = f"{PROSE} {ACCESS}"
    docs = spark.createDataFrame([(7, text, len(text))] * 3, "doc_id long, text string, n_chars long")
    masked = corpus_pipeline.mask_secrets(spark, docs, workdir).collect()
    assert [r["text"] for r in masked] == [f"{PROSE} [SECRET]"] * 3
    assert corpus_pipeline.drop_near_duplicates(spark, docs, workdir).count() == 1

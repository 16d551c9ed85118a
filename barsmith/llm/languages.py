"""Languages of whole texts, mixed ones included, learned from documents with a known language.

The script of a word narrows down the languages it can be in. Each word then has a score per
language, from the odds of its letter sequences, and a Viterbi pass over the words finds the
likeliest labels when every switch of language costs a penalty. Words labelled alike in a row are a
span; a document's language is the one whose spans hold the most letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import written

#: First and last code point of Unicode blocks whose letters tell languages apart.
SCRIPTS = [
    (0x0041, 0x024F, "Latin"), (0x0370, 0x03FF, "Greek"), (0x0400, 0x052F, "Cyrillic"), (0x0530, 0x058F, "Armenian"),
    (0x0590, 0x05FF, "Hebrew"), (0x0600, 0x077F, "Arabic"), (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"),
    (0x0B80, 0x0BFF, "Tamil"), (0x0E00, 0x0E7F, "Thai"), (0x10A0, 0x10FF, "Georgian"), (0x1100, 0x11FF, "Hangul"),
    (0x1E00, 0x1EFF, "Latin"), (0x1F00, 0x1FFF, "Greek"), (0x3040, 0x30FF, "Kana"), (0x3400, 0x4DBF, "Han"),
    (0x4E00, 0x9FFF, "Han"), (0xAC00, 0xD7AF, "Hangul"),
]
UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
#: Documents per language that the odds are learned from, at most.
SAMPLE = 4000
#: Letter sequences are counted by hash in so many cells.
CELLS = 1 << 16
#: Log-odds that one switch of language costs, and what a word costs in a language that doesn't use its script.
SWITCH, FOREIGN = 8.0, 50.0
#: A language uses a script that holds at least this share of its letters.
USED = 0.02
#: Words remembered with their scores, about, and words looked up at once, about.
WORDS, STEP = 400_000, 100_000


@cache
def script(letter: str) -> str:
    code = ord(letter)
    return next((name for first, last, name in SCRIPTS if first <= code <= last), "other")


def sequences(words: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Cells of the sequences of one to four letters in all words, whose edges are marked.

    Gives the place of each word among the letters of all of them, and for every length the cells of the
    sequences that start at each letter; one that would leave its word has the cell CELLS.
    """
    marked = [f"<{w.lower()}>" for w in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4")
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(letters))
    found, hashed = [], np.zeros(len(letters), np.uint32)
    for n in range(4):
        hashed = hashed[: len(letters) - n] * np.uint32(1_000_003) + letters[n:]
        cells = (hashed * np.uint32(2_654_435_769)) // np.uint32((1 << 32) // CELLS)
        found.append(np.where(left[: len(hashed)] > n, cells, np.uint32(CELLS)))
    return starts, found


class LanguageModel(dict):
    """Scores of words per language; as a dict, holds the row of a word in `scores`."""

    def __init__(self, counts: pd.DataFrame):
        """`counts` has lang, kind ('cell' or 'script'), item and n."""
        super().__init__()
        self.languages = sorted(counts["lang"].unique())
        cells = np.zeros((len(self.languages), CELLS))
        seen, scripts = counts[counts["kind"] == "cell"], counts[counts["kind"] == "script"]
        cells[seen["lang"].map(self.languages.index).to_numpy(int), seen["item"].astype(int).to_numpy()] = seen["n"]
        odds = np.log((cells + 0.5) / (cells.sum(axis=1, keepdims=True) + 0.5 * CELLS)).T
        self.odds = np.vstack([odds, np.zeros(len(self.languages))]).astype(np.float32)
        share = scripts.pivot_table(index="item", columns="lang", values="n", aggfunc="sum", fill_value=0).reindex(columns=self.languages, fill_value=0)
        self.uses = {name: (row > 0).to_numpy() for name, row in share.where(share >= USED * share.sum(), 0).iterrows()}
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.scores = np.zeros((1 << 12, len(self.languages)), np.float32)
        self.letters = np.zeros(1 << 12, np.int64)
        self.used = 0

    def score(self, words: list[str]) -> np.ndarray:
        """Log-odds of words per language, against the best one; sequences overlap, so they count a quarter each."""
        starts, found = sequences(words)
        total = self.odds.take(found[0], axis=0)
        for cells in found[1:]:
            total[: len(cells)] += self.odds.take(cells, axis=0)
        total = np.add.reduceat(total, starts) / 4
        everywhere = np.ones(len(self.languages), bool)
        uses = np.array([self.uses.get(script(w[0]), everywhere) for w in words])
        total -= np.where(uses | ~uses.any(axis=1, keepdims=True), 0, FOREIGN)
        return total - total.max(axis=1, keepdims=True)

    def rows(self, words: list[str]) -> np.ndarray:
        """The row of each word in `scores` and `letters`; words not met before are scored together."""
        new = [w for w in set(words) if w not in self]
        if new:
            if self.used + len(new) > len(self.scores):
                more = max(self.used, len(new))
                self.scores = np.concatenate([self.scores, np.zeros((more, len(self.languages)), np.float32)])
                self.letters = np.concatenate([self.letters, np.zeros(more, np.int64)])
            here = slice(self.used, self.used + len(new))
            # Numerals such as fractions are no letters.
            self.letters[here] = [len(w) if w[0].isalpha() or any(map(str.isalpha, w)) else 0 for w in new]
            self.scores[here] = np.where(self.letters[here, None] > 0, self.score(new), 0)
            self.update(zip(new, range(here.start, here.stop), strict=True))
            self.used = here.stop
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def label_words(scores: np.ndarray, lengths: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The likeliest language of each word, for texts one after another with `lengths` words.

    All texts take their next word at once, longest text first, so a step is one operation on a shrinking table.
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    first = np.cumsum(active) - active
    # The n-th words of all texts lie side by side.
    step = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = first[step] + np.repeat(rank, lengths) if len(scores) else step
    dealt = np.empty_like(scores)
    dealt[place] = scores
    best, came = np.zeros((len(lengths), scores.shape[1]), scores.dtype), np.empty(len(scores), np.int32)
    stayed = np.empty(scores.shape, bool)
    for start, n in zip(first, active, strict=True):
        now, here = best[:n], slice(start, start + n)
        came[here] = now.argmax(axis=1)
        moved = now.max(axis=1, keepdims=True) - switch
        np.greater_equal(now, moved, out=stayed[here])
        np.maximum(now, moved, out=now)
        now += dealt[here]
    labels, at = np.empty(len(scores), np.int64), best.argmax(axis=1)
    for start, n in zip(first[::-1], active[::-1], strict=True):
        here = slice(start, start + n)
        labels[here] = at[:n]
        at[:n] = np.where(stayed[here][np.arange(n), at[:n]], at[:n], came[here])
    return labels[place]


def count_sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letter sequences and scripts by language, counted batch by batch."""
    for batch in batches:
        found = []
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter(w for text in texts for w in WORD.findall(text) if w[0].isalpha())
            if not words:
                continue
            times, scripts = np.fromiter(words.values(), np.int64, len(words)), Counter()
            for word, n in words.items():
                scripts[script(word[0])] += n * len(word)
            starts, parts = sequences(list(words))
            own = np.repeat(times, np.diff(starts, append=len(parts[0])))
            cells = sum(np.bincount(cell, own[: len(cell)], CELLS + 1)[:CELLS] for cell in parts).astype(np.int64)
            found += [(lang, "cell", str(item), int(cells[item])) for item in np.flatnonzero(cells)]
            found += [(lang, "script", item, n) for item, n in scripts.items()]
        yield pd.DataFrame(found, columns=["lang", "kind", "item", "n"])


def learn(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages in `labelled` (text, lang); None if no text there has a letter.

    Learns from about `sample` distinct texts of each language, chosen by hash. The driver gets counts by cell,
    whose number is bounded for each language.
    """
    texts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = texts.groupBy("lang").agg(F.count("*").alias("_n"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(float(1 << 30)) * sample / F.col("_n")
    some = texts.join(F.broadcast(sizes), "lang").where(chosen).select("lang", "text").distinct()
    counts = some.mapInPandas(count_sequences, "lang string, kind string, item string, n long").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    return LanguageModel(found) if len(found) else None


def spans(text: str, model: LanguageModel) -> list[tuple[int, int, str]]:
    """First and last place (exclusive) of each stretch of a text in one language, and the language."""
    words = list(WORD.finditer(text))
    rows = model.rows([w[0] for w in words])
    labels = label_words(model.scores[rows], np.array([len(words)])) if words else []
    found: list[tuple[int, int, str]] = []
    for word, label in zip(words, labels, strict=True):
        lang = model.languages[label]
        start = found.pop()[0] if found and found[-1][2] == lang else word.start()
        found.append((start, word.end(), lang))
    return found


def languages(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """doc_id, lang_pred, score (share of the letters in spans of that language) and n_spans of each whole text.

    `labelled` (text, lang) is what the model learns from. A text that is null or has no letter gets `und` and
    score 0, and so does every text if there is nothing to learn from. Ties go to the first language in text order.
    An empty table gives no rows; a repeated row is scored each time; other columns are ignored.
    """
    model = learn(labelled, sample)
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_spans"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = held.value
        names = np.array([*known.languages, UNKNOWN], object)
        for texts in batches:
            if known.used > WORDS:
                known.forget()
            rows, lengths, waiting = [], np.zeros(len(texts), int), []
            for k, text in enumerate(texts):
                found = WORD.findall(text or "")
                lengths[k] = len(found)
                waiting += found
                if len(waiting) > STEP:
                    rows.append(known.rows(waiting))
                    waiting = []
            words = np.concatenate([*rows, known.rows(waiting)])
            labels, own = label_words(known.scores[words], lengths), np.repeat(np.arange(len(texts)), lengths)
            letters = np.zeros((len(texts), len(known.languages)))
            np.add.at(letters, (own, labels), known.letters[words])
            total, top = letters.sum(axis=1), letters.argmax(axis=1)
            begins = np.append(True, (labels[1:] != labels[:-1]) | (own[1:] != own[:-1]))[: len(words)]
            yield pd.DataFrame({
                "lang_pred": names[np.where(total > 0, top, len(names) - 1)],
                "score": letters.max(axis=1) / np.maximum(total, 1), "n_spans": np.bincount(own[begins], minlength=len(texts)),
            })

    found = F.pandas_udf(score, "lang_pred string, score double, n_spans long")
    return written(docs.select("doc_id", found("text").alias("found")), "languages").select("doc_id", "found.*")

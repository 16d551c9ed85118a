"""Exact byte-pair encoding and decoding of whole texts with a given tokenizer file.

Forced-boundary splitting: a pair of neighbouring bytes that occurs inside no token of the
vocabulary can never be merged across, so every such pair is a certain cut. The text is cut
there, fragments are encoded independently, and their ids are concatenated. Where no token
holds white space, each space is such a cut, and the ids of recurring pieces are remembered.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel


LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: A lower-case word of these letters, and the punctuation that may follow it.
PLAIN = re.compile(f"([{LETTERS}]+)([.,!?]*)")


class BoundaryEncoder(dict):
    """Encodes like the tokenizer of a `tokenizers` JSON file; as a dict, holds ids by piece of text."""

    #: Pieces remembered at most, and the longest one remembered.
    PIECES, LONGEST = 700_000, 64

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(spec)["model"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        tokens = [t.removesuffix(suffix) for t in model["vocab"]]
        self.inside = {t[i : i + 2] for t in tokens for i in range(len(t) - 1)}
        #: Fragments that don't end a word are encoded without the mark of a word's end.
        self.model = self.tokenizer.model
        self.unended = BPE(model["vocab"], merges) if suffix else self.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [t.content for t in added]
        plain = not any(t.lstrip or t.rstrip or t.single_word or any(c.isspace() for c in t.content) for t in added)
        space = "Ġ"  # how byte-level vocabularies write a space
        self.cut_at_spaces = plain and not any(space in pair for pair in self.inside) and not self.tokenizer.encode(" \n ", add_special_tokens=False).ids
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = str.maketrans({c: byte_level.pre_tokenize_str(c)[0][0] for c in LETTERS})
        #: Whether plain words pass normalization and pre-tokenization as PLAIN splits them.
        self.plain = self.cut_at_spaces and self._words("Éaß,.!") == ["éaß".translate(self.letters), ",.!"]
        self.names = {i: t for t, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}

    def _words(self, piece: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            piece = self.tokenizer.normalizer.normalize_str(piece)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]

    def _fragments(self, word: str) -> list[int]:
        """Ids of one word, which is cut wherever no token holds the pair of bytes."""
        if self.inside.issuperset(map(add, word, word[1:])):
            return [t.id for t in self.model.tokenize(word)]
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.inside)]
        ids = [t.id for i, j in pairwise(cuts) for t in self.unended.tokenize(word[i:j])]
        return ids + [t.id for t in self.model.tokenize(word[cuts[-1] :])]

    def _encode(self, piece: str) -> bytes:
        if self.plain and (match := PLAIN.fullmatch(piece.lower())):
            word, marks = match.groups()
            return self[word] + self[marks] if marks else array("I", self._fragments(word.translate(self.letters))).tobytes()
        if self.tokenizer.pre_tokenizer is None or any(a in piece for a in self.added):
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = [i for word in self._words(piece) for i in self._fragments(word)]
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(piece) <= self.LONGEST:
            if len(self) >= self.PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text as little-endian unsigned 32-bit integers; null counts as empty."""
        text = text or ""
        pieces = text.replace("\n", " ").split(" ") if self.cut_at_spaces else [text]
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included."""
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def map_ids(docs: DataFrame, spec: str, schema: str, rows: Callable[[int, np.ndarray, BoundaryEncoder], Iterator[tuple]]) -> DataFrame:
    """Rows that a function makes of each document's place in its batch and token ids, with doc_id for the place.

    The tokenizer file's content is sent along.
    """
    # A worker process keeps a broadcast value between tasks, and with it the encoder put there.
    held = docs.sparkSession.sparkContext.broadcast({"spec": spec})
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = held.value.get("encoder")
        if encoder is None:
            encoder = held.value["encoder"] = BoundaryEncoder(held.value["spec"])
        for batch in batches:
            made = pd.DataFrame((r for i, t in enumerate(batch["text"]) for r in rows(i, encoder.encode(t), encoder)), columns=names)
            ids = pd.array([None if i is None else int(i) for i in batch["doc_id"]], "Int64")
            yield made.assign(doc_id=ids[made["doc_id"].to_numpy(int)])

    # As text, since pandas turns whole numbers beside nulls into floats, which round large ones.
    return docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, schema)


def encode(docs: DataFrame, spec: str) -> DataFrame:
    """doc_id and the token ids of each whole text, as `ids`."""
    return map_ids(docs, spec, "doc_id long, ids array<long>", lambda i, ids, _: [(i, ids)])


def round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """Encodes and decodes each whole text: doc_id, n_tokens, and SHA-256 of the ids and of the decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers, text as UTF-8. A null or empty text
    has no tokens and decodes to an empty one. Other columns are ignored.
    """

    def digests(doc_id: int, ids: np.ndarray, encoder: BoundaryEncoder) -> list[tuple]:
        text = encoder.decode(ids)
        return [(doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())]

    return map_ids(docs, spec, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)

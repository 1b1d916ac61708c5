"""Byte-pair encoding and decoding of whole texts, cut where no token can reach across.

A merge only ever builds tokens of the vocabulary.  Two neighbouring bytes that
stand side by side in no token therefore never end up in the same one, and the
text can be cut between them: the fragments are encoded independently and their
ids concatenated.  White space is part of no token at all, so every run of it is
such a cut, and most fragments are plain words that recur all over the corpus.
Their ids are kept in a table of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache, cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from .rows import slices, texts

# Words, and pieces of words, whose ids a Python worker remembers since the table was last renewed; as many again stay from before.
KNOWN = 600_000

# The characters that regular expressions of the tokenizer treat as white space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# str.split() also splits at these separators, which are ordinary characters to the tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Printable Latin letters, digits and signs: one code point each, in normal form, and lower-cased one by one.
LATIN = re.compile("[!-~\xa1-\xac\xae-\u012f\u0131-\u01c3]*")


# Byte-level tokenizers write the bytes that are no printable Latin-1 characters as those from U+0100 on.
BYTE_ALPHABET = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}


class Remembered(dict):
    """The values of ``make`` for the keys asked for lately, ``known`` of them and as many from before."""

    def __init__(self, make: Callable[[str], bytes], known: int):
        super().__init__()
        self.make = make
        self.known = known
        self.before: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.known:
            self.before = self.copy()
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Token ids as little-endian 32-bit integers, put together from those of words and of their pieces.

    Words differ by case and by the signs around them much more often than their pieces do.
    """

    def __init__(self, path: str, known: int = KNOWN):
        self.words = Remembered(self.word_ids, known)
        self.parts = Remembered(self.piece_ids, known)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        bodies = [t.removesuffix(suffix) if suffix else t for t in vocab]
        if any("Ġ" in t for t in bodies if len(t) > 1):
            raise ValueError(f"{path}: white space occurs inside tokens, so words are no independent fragments")
        self.joined = {t[i : i + 2] for t in bodies for i in range(len(t) - 1)}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.ending = self.tokenizer.model
        # A fragment that does not end its word takes the same merges without the word-end mark.
        self.inner = models.BPE(vocab=vocab, merges=merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_re = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def pieces(self, word: str) -> list[str]:
        """The word as the tokenizer's own normaliser and splitter see it, in its byte alphabet."""
        if LATIN.fullmatch(word):
            parts = SPLIT.findall(word.lower())
            return parts if word.isascii() else [p.encode().decode("latin-1").translate(BYTE_ALPHABET) for p in parts]
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return [piece for piece, _ in split(self.tokenizer.normalizer.normalize_str(word))]

    def fragments(self, piece: str) -> list[str]:
        """The piece cut between all neighbours that occur together in no token."""
        pairs = list(map(str.__add__, piece, piece[1:]))
        if self.joined.issuperset(pairs):
            return [piece]
        cuts = [0, *(i for i, pair in enumerate(pairs, 1) if pair not in self.joined), len(piece)]
        return [piece[i:j] for i, j in zip(cuts, cuts[1:])]

    def piece_ids(self, piece: str) -> bytes:
        *inner, last = self.fragments(piece)
        ids = [t.id for fragment in inner for t in self.inner.tokenize(fragment)]
        ids += [t.id for t in self.ending.tokenize(last)]
        return array("I", ids).tobytes()

    def word_ids(self, word: str) -> bytes:
        return b"".join([self.parts[piece] for piece in self.pieces(word)])

    def plain_ids(self, text: str) -> bytes:
        """Token ids of a text without special strings."""
        words = [w for w in WHITE_SPACE.split(text) if w] if SEPARATORS.search(text) else text.split()
        return b"".join([self.words[w] for w in words])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text; special strings inside it become their special ids."""
        parts, at = [], 0
        if self.special and "<" in text:
            for found in self.special_re.finditer(text):
                parts += self.plain_ids(text[at : found.start()]), np.array([self.special[found.group()]], "<u4").tobytes()
                at = found.end()
        return b"".join([*parts, self.plain_ids(text[at:] if at else text)])

    @cached_property
    def names(self) -> np.ndarray:
        """The token of each id."""
        return np.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())], object)

    def decode(self, ids: bytes) -> str:
        """The text that the tokenizer gives back for the ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4")
        if self.tokenizer.decoder is None:
            return " ".join(self.names[numbers].tolist())
        return self.tokenizer.decode(numbers.tolist(), skip_special_tokens=False)


@cache
def encoder(path: str, known: int = KNOWN) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return Encoder(path, known)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every row's whole text.

    One row per input row, repeated rows included; null and empty texts have no
    ids.  ``path`` is a tokenizer file present on every machine.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = encoder(path)
        for frame in frames:
            for part in slices(frame):
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [codes.encode(t) for t in part["text"]]})

    return texts(docs).mapInPandas(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``: the text that the tokenizer gives back for the ids, special tokens included.

    Null ids count as none, whose text is empty.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = encoder(path)
        for frame in frames:
            for part in slices(frame):
                yield part.assign(decoded=[codes.decode(x or b"") for x in part["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, ids binary, decoded string")


def encoded_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and the digests of its ids and of the text decoded from them.

    Encoding and decoding share a worker, and neither ids nor decoded texts leave it.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = encoder(path)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = codes.encode(text)
                decoded = codes.decode(ids).encode()
                rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]).astype({"doc_id": frame["doc_id"].dtype})

    return texts(docs).mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")

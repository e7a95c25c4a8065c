"""Byte-pair encoding and decoding of whole texts, by forced boundaries.

A pair of bytes that occurs inside no token of the vocabulary can never be
merged across.  Such a pair marks a certain cut: what stands before and after
it may be encoded apart and joined again.  The cuts leave short fragments that
recur all over a corpus, so each distinct fragment is encoded once per batch of
texts.  The first cuts are at white space, which no token of this kind of
vocabulary contains; Arrow makes them and finds the distinct words.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

#: Known words are forgotten once there are so many, to bound memory.
REMEMBERED = 500_000
#: Texts of these characters only: Arrow's case and space rules for them are
#: those of the tokenizer.
_PLAIN = r"^[\t\n\r\x20-\x7E\x{A1}-\x{FF}]*$"


class BoundaryTokenizer:
    """Encodes as the tokenizer in a vocabulary file does.

    ``spec`` is the text of a ``tokenizers`` JSON file with a byte-level BPE
    model that marks word ends by a suffix and drops white space.  Special
    tokens written out in a text are recognised, and none are added.
    """

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        model = parsed["model"]
        suffix = model["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._reference = Tokenizer.from_str(spec)
        self._inner = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges))
        self._last = Tokenizer(models.BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=suffix))
        self._last.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._ends_piece = np.zeros(max(model["vocab"].values()) + 1, bool)
        self._ends_piece[[i for t, i in model["vocab"].items() if t.endswith(suffix)]] = True
        (split,) = [p for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self._pieces = regex.compile(split["pattern"]["Regex"])
        self._special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._letters = _byte_letters()
        bytes_of = {chr(letter): byte for byte, letter in self._letters.items()}
        #: Whether two bytes stand side by side in any token.
        self._joined = np.zeros((256, 256), bool)
        for token in model["vocab"]:
            raw = [bytes_of[c] for c in token.removesuffix(suffix)]
            self._joined[raw[:-1], raw[1:]] = True
        self._forget()

    def _forget(self) -> None:
        """Start without known words.  Word ``i`` has the ids from
        ``_starts[i]`` up to ``_starts[i + 1]`` of ``_ids``."""
        self._known: dict[str, int] = {}
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def fragments(self, pieces: list[str]) -> list[list[str]]:
        """Cut pieces of text at every pair of bytes that no token contains.
        Returns each piece's fragments in byte letters."""
        raw = np.frombuffer(" ".join(pieces).encode(), np.uint8)
        spaces = raw == 32
        certain = ~self._joined[raw[:-1], raw[1:]] & ~spaces[:-1] & ~spaces[1:]
        marked = np.insert(raw, np.flatnonzero(certain) + 1, 10).tobytes().decode("latin-1")
        return [p.split("\n") for p in marked.translate(self._letters | {10: 10, 32: 32}).split(" ")]

    def _learn(self, words: list[str]) -> None:
        """Encode words not met before, each of their distinct pieces once."""
        found = [[w] if w.isascii() and w.isalpha() else self._split(w) for w in words]
        pieces = {p: i for i, p in enumerate(dict.fromkeys(p for own in found for p in own))}
        ids, ends = self._encode_pieces(list(pieces))
        starts = np.concatenate([[0], ends])
        places = np.array([pieces[p] for own in found for p in own], np.int64)
        flat, sizes = _gathered(ids, starts, places)
        bounds = np.cumsum([0, *map(len, found)])
        ends = np.concatenate([[0], np.cumsum(sizes)])[bounds]
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._starts = np.concatenate([self._starts, len(self._ids) + ends[1:]])
        self._ids = np.concatenate([self._ids, flat])

    def _split(self, word: str) -> list[str]:
        """The pieces of a word that are encoded apart.  What counts as a letter
        may differ between Unicode versions, so the tokenizer itself splits
        words with characters beyond Latin-1."""
        if max(word, default="") <= "\xff":
            return self._pieces.findall(word)
        return [word[a:b] for _, (a, b) in self._reference.pre_tokenizer.pre_tokenize_str(word)]

    def _encode_pieces(self, new: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces, and where those of each piece end."""
        if not new:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        cut = self.fragments(new)
        # The last fragments go through the model in one call; its result falls
        # apart again after each token that ends a piece.
        flat = np.array(self._last.encode(" ".join([own[-1] for own in cut])).ids, np.int32)
        ends = np.flatnonzero(self._ends_piece[flat]) + 1
        before = {place: own[:-1] for place, own in enumerate(cut) if len(own) > 1}
        if before:
            distinct = list({f for fragments in before.values() for f in fragments})
            known = {f: e.ids for f, e in zip(distinct, self._inner.encode_batch(distinct))}
            ids = [[i for f in fragments for i in known[f]] for fragments in before.values()]
            places = np.array(list(before))
            counts = np.array([len(i) for i in ids])
            begins = np.concatenate([[0], ends[:-1]])
            flat = np.insert(flat, np.repeat(begins[places], counts), [i for row in ids for i in row])
            longer = np.zeros(len(new), np.int64)
            longer[places] = counts
            ends = ends + np.cumsum(longer)
        return flat, ends

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of each text; a null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        special = pc.match_substring_regex(texts, "|".join(map(regex.escape, self._special))).to_numpy(False)
        if not special.any():
            return self._encode_ordinary(texts)
        parts: list[str] = []
        counts = []
        for text, marked in zip(texts.to_pylist(), special):
            own = self._special_split.split(text) if marked else [text]
            parts += own
            counts.append(len(own))
        ordinary = self._encode_ordinary(pa.array(["" if p in self._special else p for p in parts], pa.string()))
        ids = [
            np.array([self._special[p]], np.int32) if p in self._special else i.values.to_numpy()
            for p, i in zip(parts, ordinary)
        ]
        sizes = np.cumsum([0, *map(len, ids)])[np.cumsum([0, *counts])]
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate(ids)))

    def _encode_ordinary(self, texts: pa.Array) -> pa.ListArray:
        plain = pc.match_substring_regex(texts, _PLAIN)
        normal = pc.utf8_lower(texts)
        if not pc.all(plain).as_py():
            normalize = self._reference.normalizer.normalize_str
            others = pa.array([normalize(t) for t in texts.filter(pc.invert(plain)).to_pylist()], pa.string())
            normal = pc.replace_with_mask(normal, pc.invert(plain), others)
        words = pc.ascii_split_whitespace(normal)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self._known]
        if len(self._known) + len(new) > REMEMBERED:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        places = np.fromiter(map(self._known.__getitem__, distinct), np.int64, len(distinct))
        ids, sizes = _gathered(self._ids, self._starts, places[coded.indices.to_numpy()])
        ends = np.concatenate([[0], np.cumsum(sizes)])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


def _gathered(ids: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` at ``places`` one after the other, and their sizes."""
    begins = starts[places]
    sizes = starts[places + 1] - begins
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return ids[np.arange(total) + np.repeat(begins - ends + sizes, sizes)], sizes


def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 0x100 + i for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> BoundaryTokenizer:
    """One tokenizer per worker process."""
    return BoundaryTokenizer(spec)


@lru_cache(maxsize=2)
def token_texts(spec: str) -> pa.Array:
    """The text of each token by id, special tokens included."""
    parsed = json.loads(spec)
    tokens = parsed["model"]["vocab"] | {t["content"]: t["id"] for t in parsed["added_tokens"]}
    texts = [None] * (max(tokens.values()) + 1)
    for text, i in tokens.items():
        texts[i] = text
    return pa.array(texts, pa.string())


def decode_ids(ids: pa.ListArray, spec: str) -> pa.Array:
    """Text of each row of ids.  A vocabulary file without a decoder writes
    tokens with a space between."""
    tokens = token_texts(spec).take(ids.flatten())
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
    joined = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), tokens)
    return pc.if_else(ids.is_valid(), pc.binary_join(joined, " "), None)


#: Texts or rows of ids that are worked on at once.
_ROWS = 500


def encode(text: Column, spec: str) -> Column:
    """Token ids of a text column, as array<int>.  Null texts count as empty
    and have no tokens.  ``spec`` is the text of the vocabulary file, so that
    workers need no access to the file itself."""

    @F.arrow_udf("array<int>")
    def to_ids(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(spec)
        parts = [tokenizer.encode(texts[i : i + _ROWS]) for i in range(0, len(texts), _ROWS)]
        return pa.concat_arrays(parts or [pa.array([], pa.list_(pa.int32()))])

    return to_ids(text)


def decode(ids: Column, spec: str) -> Column:
    """Text of a column of token ids; null ids give null."""

    @F.arrow_udf("string")
    def to_text(rows: pa.Array) -> pa.Array:
        parts = [decode_ids(rows[i : i + _ROWS], spec) for i in range(0, len(rows), _ROWS)]
        return pa.concat_arrays(parts or [pa.array([], pa.string())])

    return to_text(ids)

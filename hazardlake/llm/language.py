"""Language identification by nearest centroid.

A text becomes a vector of hashed byte pairs and triples, weighted by TF-IDF
and scaled to length one.  Each language is described by several centroids,
found by clustering its training vectors by cosine, since one language may be
written in several ways.  A text gets the language of the centroid with the
greatest cosine.  It is rejected if even that centroid is much farther than
texts of its length usually are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.columns import bounded_sample

#: Language given to texts without any letter.
UNDETERMINED = "und"
#: Number of hashed n-gram features, a power of two.
WIDTH_BITS = 12
WIDTH = 1 << WIDTH_BITS

#: Letters, and numbers that are not made of digits, such as fractions.
_LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters separate words.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed byte pairs and triples of the lower-cased words."""
    raw = text.lower().encode("utf-8", "replace").translate(_WORDS_ONLY)
    codes = np.frombuffer(b"  " + raw + b" ", np.uint8).astype(np.uint32)
    pairs = codes[:-1] | codes[1:] << 8
    triples = pairs[:-1] | codes[2:] << 16
    shift = np.uint32(32 - WIDTH_BITS)
    counts = np.bincount((triples * np.uint32(2654435761)) >> shift, minlength=WIDTH)
    counts += np.bincount((pairs * np.uint32(2246822519)) >> shift, minlength=WIDTH)
    # Runs of separators say nothing about the language.
    counts[int(np.uint32(0x202020 * 2654435761 & 0xFFFFFFFF) >> shift)] = 0
    counts[int(np.uint32(0x2020 * 2246822519 & 0xFFFFFFFF) >> shift)] = 0
    return counts


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has one row per centroid; ``owners`` gives each one's
    place in ``languages``; ``floors`` has the least cosine that is accepted,
    by the binary logarithm of the number of n-grams."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    floors: np.ndarray

    def vectors(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Unit TF-IDF vectors, and the length band of each text."""
        counts = _count_rows(texts)
        bands = _bands(counts)
        return _weighted(counts, self.idf), bands

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the place of its language, the cosine, and whether it
        is close enough to be accepted."""
        best = np.empty(len(texts), np.int64)
        cosine = np.empty(len(texts), np.float32)
        bands = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), 512):
            part = slice(start, start + 512)
            vectors, bands[part] = self.vectors(texts[part])
            similar = vectors @ self.centroids.T
            best[part] = similar.argmax(axis=1)
            cosine[part] = similar.max(axis=1)
        return self.owners[best], np.clip(cosine, 0, 1), cosine >= self.floors[bands]


def _bands(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts.sum(axis=1)).astype(np.int64).clip(0, 31)


def _count_rows(texts: list[str]) -> np.ndarray:
    counts = np.empty((len(texts), WIDTH), np.float32)
    for row, text in enumerate(texts):
        counts[row] = ngram_counts(text)
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Turn counts into unit vectors, in place."""
    np.sqrt(counts, out=counts)
    counts *= idf
    for start in range(0, len(counts), 512):
        part = counts[start : start + 512]
        part /= np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
    return counts


def _cluster(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of unit vectors by k-means with cosine similarity."""
    centres = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(12):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = sums[np.bincount(nearest, minlength=len(centres)) > 0]
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit_centroids(
    texts: list[str], langs: list[str], clusters: int = 6, slack: float = 0.35
) -> LanguageModel:
    """Fit a model in memory on texts with known languages.

    ``slack`` times the cosine that all but a hundredth of the training texts
    of a length band exceed is the least cosine accepted there.
    """
    rng = np.random.default_rng(11)
    names = tuple(sorted(set(langs)))
    counts = _count_rows(texts)
    idf = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    bands = _bands(counts)
    vectors = _weighted(counts, idf)
    labels = np.array([names.index(x) for x in langs], np.int64)
    parts = [_cluster(vectors[labels == i], clusters, rng) for i in range(len(names))]
    centroids = np.concatenate([*parts, np.zeros((0, WIDTH), np.float32)]).astype(np.float32)
    owners = np.repeat(np.arange(len(names)), [len(p) for p in parts])
    floors = np.zeros(32, np.float32)
    if len(texts):
        closest = (vectors @ centroids.T).max(axis=1)
        for band in range(32):
            # Bands with few texts take in longer and shorter ones.
            reach = next((r for r in range(32) if (abs(bands - band) <= r).sum() >= 50), 32)
            near = closest[abs(bands - band) <= reach]
            floors[band] = slack * np.quantile(near, 0.01)
        floors = np.minimum.accumulate(floors[::-1])[::-1]
    return LanguageModel(names, idf, centroids, owners, floors)


def fit_language_model(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1000,
    longest: int = 50_000,
) -> LanguageModel:
    """Fit a model on a bounded sample of documents with known languages.

    The sample has about ``per_language`` texts of each language, chosen by a
    hash of the id, of at most ``longest`` characters each, so that it fits in
    the memory of one process.  Rows without text or language are not used.
    """
    known = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= longest))
    rows = bounded_sample(known, "id", per_language, ["lang"]).select("id", "text", "lang").collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"]))
    return fit_centroids([r["text"] for r in rows], [r["lang"] for r in rows])


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Language of a text column, as a struct of ``lang``, ``score`` (the
    cosine, 0 to 1) and ``accepted``.

    Null texts and texts without a letter get ``und``, score 0, and are not
    accepted; so does every text if the model knows no language.  A rejected
    text still names its nearest language.
    """

    @F.arrow_udf("lang string, score double, accepted boolean")
    def identify(texts: pa.Array) -> pa.Array:
        values = [t or "" for t in texts.to_pylist()]
        lang = np.full(len(values), UNDETERMINED, object)
        score, accepted = np.zeros(len(values)), np.zeros(len(values), bool)
        lettered = np.array([has_letter(t) for t in values], bool)
        if lettered.any() and model.languages:
            owner, cosine, near = model.predict([t for t, x in zip(values, lettered) if x])
            lang[lettered] = np.array(model.languages, object)[owner]
            score[lettered], accepted[lettered] = cosine, near
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)],
            ["lang", "score", "accepted"],
        )

    return identify(text).alias("language")

"""Toxicity of texts by a convolutional classifier.

Every word is the sum of hashed embeddings: two of the whole word and one of
its first letters, which inflected forms share.  Filters of several widths run
over the words, the greatest response of each filter in the text is kept, and
a weighted sum of these is the text's logit.  The model is trained here, in
numpy.  The threshold is calibrated by language, which is itself predicted from
the text.  The greatest response grows with the number of words, so the
threshold of long texts is raised by a margin found on such texts.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.columns import bounded_sample
from hazardlake.llm.language import LanguageModel, fit_centroids

#: Words of one, two and three neighbours are seen by the filters.
WIDTHS = (1, 2, 3)
#: Rows of each of the two word tables and of the table of word beginnings.
TABLE = 1 << 15
DIM = 8
FILTERS = 4
#: Bytes of a word that count as its beginning.
BEGINNING = 4

#: Upper-case ASCII letters become lower-case, other ASCII becomes space.
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _word_rows(word: bytes) -> tuple[int, int, int]:
    one, two = zlib.crc32(word), zlib.crc32(word, 1)
    begins = zlib.crc32(word[:BEGINNING], 2)
    return one % TABLE, TABLE + two % TABLE, 2 * TABLE + begins % TABLE


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


@dataclass
class ToxicityModel:
    """``embeddings`` is read by hashed rows.  ``filters`` has, for each offset
    of each width in turn, a matrix from embedding to filter responses."""

    embeddings: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    languages: LanguageModel
    offsets: np.ndarray
    long_from: int = 0
    long_margin: float = 0.0

    def responses(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest response of each filter over the words of one text, and
        the word where its window begins.  ``parts`` has what each word gives
        to each offset of each filter.  Windows may run over the text's end."""
        best, where, column = [], [], 0
        for width in WIDTHS:
            total = parts[:, column].copy()
            for offset in range(1, width):
                total[:-offset] += parts[offset:, column + offset]
            where.append(total.argmax(axis=0))
            best.append(total.max(axis=0))
            column += width
        return np.concatenate(best), np.concatenate(where)

    def logit(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.intercept

    def thresholds(self, texts: list[str | None]) -> np.ndarray:
        """The logit from which each text counts as toxic."""
        owner = self.languages.predict([t or "" for t in texts])[0] if self.languages.languages else -1
        return self.offsets[owner] + self.long_margin * np.array([len(t or "") > self.long_from for t in texts])


class _Lookup(dict):
    """Rows of distinct words, in the order in which they were first seen."""

    def __init__(self) -> None:
        super().__init__()
        self.rows: list[tuple[int, int, int]] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self.rows)
        self.rows.append(_word_rows(word))
        return place


def text_logits(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """Uncalibrated logits.  The distinct words of the texts meet the filters
    once each; a text then gathers what its words gave."""
    lookup = _Lookup()
    docs = [
        np.fromiter(map(lookup.__getitem__, words), np.int32, len(words))
        for words in map(text_words, texts)
    ]
    rows = np.array(lookup.rows, np.int64).reshape(-1, 3)
    parts = np.empty((len(rows), sum(WIDTHS), FILTERS), np.float32)
    for start in range(0, len(rows), 1 << 16):
        block = model.embeddings[rows[start : start + (1 << 16)]].sum(axis=1)
        parts[start : start + (1 << 16)] = np.einsum("nd,kdf->nkf", block, model.filters, optimize=True)
    pooled = np.zeros((len(texts), len(WIDTHS) * FILTERS), np.float32)
    for i, doc in enumerate(docs):
        if len(doc):
            pooled[i] = model.responses(parts[doc])[0]
    return model.logit(pooled)


def _start(words: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """A model whose first embedding dimension starts from how much more often
    than expected a hashed word occurs in toxic texts; the rest is random."""
    size = 3 * TABLE
    seen, bad = np.zeros(size), np.zeros(size)
    for doc, label in zip(words, toxic):
        rows = np.unique(doc)
        seen[rows] += 1
        bad[rows] += label
    expected = seen * toxic.mean()
    embeddings = rng.normal(0, 0.02, (size, DIM)).astype(np.float32)
    embeddings[:, 0] = np.clip((bad - expected) / np.sqrt(expected + 1) / 4, -0.5, 1)
    filters = rng.normal(0, 0.1, (sum(WIDTHS), DIM, FILTERS)).astype(np.float32)
    filters[:, 0] += 0.5
    count = len(WIDTHS) * FILTERS
    return ToxicityModel(
        embeddings, filters, np.full(count, -0.5, np.float32), np.full(count, 0.5, np.float32),
        -2.0, fit_centroids([], []), np.zeros(0),
    )


def _train(model: ToxicityModel, words: list[np.ndarray], toxic: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Minimise the log loss by Adagrad.  Through the maximum, only the words
    of the winning windows learn."""
    count = len(WIDTHS) * FILTERS
    first = np.repeat(np.cumsum([0, *WIDTHS[:-1]]), FILTERS)
    spans = [
        (np.repeat(np.arange(count), np.repeat(WIDTHS, FILTERS))),
        np.concatenate([np.arange(w) for w in WIDTHS for _ in range(FILTERS)]),
    ]
    owner, offset = spans
    column, lane = first[owner] + offset, owner % FILTERS
    state = [np.full_like(a, 1e-2) for a in (model.embeddings, model.filters, model.bias, model.weights)]
    moved = 1e-2
    balance = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-3), 0.5 / max(1 - toxic.mean(), 1e-3))
    for epoch in range(epochs):
        rate = 0.05 / (1 + epoch)
        for i in rng.permutation(len(words)):
            doc = words[i]
            if not len(doc):
                continue
            vectors = model.embeddings[doc].sum(axis=1)
            pooled, where = model.responses(np.einsum("nd,kdf->nkf", vectors, model.filters, optimize=True))
            active = np.maximum(pooled + model.bias, 0)
            error = balance[i] * (1 / (1 + np.exp(-(active @ model.weights + model.intercept))) - toxic[i])
            slope = error * model.weights * (active > 0)
            place = where[owner] + offset
            real = place < len(doc)
            place, col, fil, step = place[real], column[real], lane[real], slope[owner[real]]
            to_filters = np.zeros_like(model.filters)
            np.add.at(to_filters, (col, slice(None), fil), step[:, None] * vectors[place])
            to_words = step[:, None] * model.filters[col, :, fil]
            rows = doc[place].ravel()
            grads = np.repeat(to_words, 3, axis=0)
            np.add.at(state[0], rows, grads**2)
            np.add.at(model.embeddings, rows, -rate * grads / np.sqrt(state[0][rows]))
            for values, sums, grad in (
                (model.filters, state[1], to_filters),
                (model.bias, state[2], slope),
                (model.weights, state[3], error * active),
            ):
                sums += grad**2
                values -= rate * grad / np.sqrt(sums)
            moved += error**2
            model.intercept -= float(rate * error / np.sqrt(moved))


def _best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest mistakes, in the middle of the widest gap."""
    order = np.argsort(logits)
    ordered, labels = logits[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(labels)]) + np.concatenate([np.cumsum((1 - labels)[::-1])[::-1], [0]])
    edges = np.concatenate([[ordered[0] - 1], ordered, [ordered[-1] + 1]])
    best = np.flatnonzero(wrong == wrong.min())
    cut = best[(edges[best + 1] - edges[best]).argmax()]
    return float(edges[cut] + edges[cut + 1]) / 2


def fit_texts(texts: list[str], toxic: list[int], langs: list[str | None], epochs: int = 4) -> ToxicityModel:
    """Fit a model in memory.  A quarter of the texts is kept from training
    and calibrates the thresholds; a language with under 30 such texts of
    either label shares the common one."""
    rng = np.random.default_rng(5)
    labels = np.array(toxic, np.int64)
    words = [np.array([_word_rows(w) for w in text_words(t)], np.int32).reshape(-1, 3) for t in texts]
    held = rng.random(len(texts)) < 0.25
    if not 0 < labels[~held].sum() < (~held).sum():
        held[:] = False
    model = _start([w for w, h in zip(words, held) if not h], labels[~held] if len(labels) else np.zeros(1), rng)
    # A few hundred texts of each language are enough to tell them apart.
    known = [
        (t, x) for lang in sorted({x for x in langs if x})
        for t, x in [(t, x) for t, x in zip(texts, langs) if x == lang][:400]
    ]
    model.languages = fit_centroids([t for t, _ in known], [x for _, x in known], clusters=3)
    model.offsets = np.zeros(len(model.languages.languages) + 1)
    if not 0 < labels.sum() < len(labels):
        return model
    _train(model, [w for w, h in zip(words, held) if not h], labels[~held], epochs, rng)
    check = held if 0 < labels[held].sum() < held.sum() else np.ones(len(texts), bool)
    logits = text_logits(model, [t for t, c in zip(texts, check) if c])
    model.offsets[:] = _best_threshold(logits, labels[check])
    if known:
        owner = model.languages.predict([t for t, c in zip(texts, check) if c])[0]
        for i in range(len(model.languages.languages)):
            own = owner == i
            if min(labels[check][own].sum(), (1 - labels[check][own]).sum()) >= 30:
                model.offsets[i] = _best_threshold(logits[own], labels[check][own])
    return model


def calibrate_long_texts(model: ToxicityModel, texts: list[str], toxic: list[int], long_from: int) -> None:
    """Find the margin of texts over ``long_from`` characters on given ones,
    unseen in training.  With under five of either label it stays zero."""
    labels = np.array(toxic, np.int64)
    if min(labels.sum(), (1 - labels).sum()) >= 5:
        logits = text_logits(model, texts) - model.thresholds(texts)
        model.long_from, model.long_margin = long_from, _best_threshold(logits, labels)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    lang_col: str = "lang",
    per_label: int = 2500,
    longest: int = 6_000,
) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents.

    About ``per_label`` labelled rows of each label are chosen by a hash of
    the id.  Those whose text has over ``longest`` characters only calibrate
    the threshold of such texts; those with over ten times as many are left
    out, so that the sample fits in the memory of one process.  The language
    column only guides the calibration; no score reads it.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label in (0, 1)"
    )
    chosen = bounded_sample(marked, "id", per_label, ["label"])
    texts = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where(F.length("text") <= 10 * longest)
    # The choice has at most a few thousand ids, whatever the corpus.
    rows = texts.join(F.broadcast(chosen), "id").collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"]))
    short = [r for r in rows if len(r["text"]) <= longest]
    long = [r for r in rows if len(r["text"]) > longest]
    model = fit_texts([r["text"] for r in short], [r["label"] for r in short], [r["lang"] for r in short])
    calibrate_long_texts(model, [r["text"] for r in long], [r["label"] for r in long], longest)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability-like score of a text column, 0 to 1; 0.5 is the threshold of
    the text's predicted language.  Null and empty texts, and texts without a
    letter, score 0."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        out = np.zeros(len(values))
        for start in range(0, len(values), 256):
            part = values[start : start + 256]
            logits = text_logits(model, part) - model.thresholds(part)
            wordless = np.array([not text_words(t) for t in part], bool)
            out[start : start + 256] = np.where(wordless, 0, 1 / (1 + np.exp(-np.clip(logits, -30, 30))))
        return pa.array(out)

    return score(text).alias("toxicity")

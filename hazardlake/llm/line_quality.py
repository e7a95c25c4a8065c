"""Content and boilerplate lines by a linear-chain conditional random field.

Each line of a text is described by a few rates, such as its share of capital
letters, symbols or repeated words.  A conditional random field weighs these
together with how often content and boilerplate follow each other, and Viterbi
decoding finds the best labels for all lines at once.  A document is kept if
enough of its words lie in content lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.columns import bounded_sample
from hazardlake.llm.text_counts import LINE_FIELDS, TextCounts, count_text

BOILERPLATE, CONTENT = 0, 1


def line_features(lines: np.ndarray) -> np.ndarray:
    """Bounded features of each line from its counts, the last a constant."""
    words, chars, distinct, upper, symbols, shouts, digits, stops, repeated = lines.T.astype(np.float64)
    return np.stack(
        [
            np.minimum(np.log1p(words) / 5, 1.5),
            np.minimum(chars / words / 10, 2),
            1 - distinct / words,
            upper / chars,
            np.minimum(4 * symbols / chars, 1),
            np.minimum(shouts / words, 1),
            digits / chars,
            np.minimum(3 * stops / words, 1),
            repeated,
            np.ones(len(lines)),
        ],
        axis=1,
    )


FEATURES = len(LINE_FIELDS) + 1


@dataclass(frozen=True)
class LineModel:
    """``emit`` weighs features by label; ``follow`` scores each label after each."""

    emit: np.ndarray
    follow: np.ndarray

    def label(self, texts: list[TextCounts]) -> list[np.ndarray]:
        """Best labels of the lines of each text, by Viterbi decoding.  Texts
        advance together, the longest first, so those that have ended drop
        out of the later steps."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i].lines))
        sizes = np.array([len(texts[i].lines) for i in order], np.int64)
        scores = [line_features(texts[i].lines) @ self.emit for i in order]
        flat = np.concatenate([np.zeros((0, 2)), *scores])
        begins = np.cumsum(sizes) - sizes
        back = np.zeros((len(flat), 2), np.int64)
        best = np.zeros((len(order), 2))
        for step in range(int(sizes[0]) if len(sizes) else 0):
            active = int(np.searchsorted(-sizes, -step, "left"))
            here = begins[:active] + step
            if step:
                paths = best[:active, :, None] + self.follow
                back[here] = paths.argmax(axis=1)
                best[:active] = paths.max(axis=1)
            best[:active] += flat[here]
        labels: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
        for place, i in enumerate(order):
            found = np.empty(sizes[place], np.int64)
            state = int(best[place].argmax())
            for line in range(len(found) - 1, -1, -1):
                found[line] = state
                state = back[begins[place] + line, state]
            labels[i] = found
        return labels


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


def splice(host: np.ndarray, guest: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Lines of one text with one to three runs of another's set between them,
    each of one to four lines, and which lines are the other's."""
    cuts = np.sort(rng.integers(0, len(host) + 1, rng.integers(1, 4)))
    lines, strange = [], []
    for part in np.split(host, cuts):
        if strange:
            start = rng.integers(len(guest))
            run = guest[start : start + rng.integers(1, 5)]
            lines.append(run)
            strange.append(np.ones(len(run), bool))
        lines.append(part)
        strange.append(np.zeros(len(part), bool))
    return np.concatenate(lines), np.concatenate(strange)


def fit_lines(texts: list[TextCounts], labels: list[int], steps: int = 120) -> LineModel:
    """Fit by gradient ascent on the likelihood of the line labels.

    All lines of a text have the text's label.  So that the model also learns
    how labels change within a text, every text is given a second time with
    runs of lines of the other label spliced in.  Without texts of both labels,
    every line counts as content."""
    whole = [(t.lines, y) for t, y in zip(texts, labels) if len(t.lines)]
    emit, follow = np.zeros((FEATURES, 2)), np.zeros((2, 2))
    if len({y for _, y in whole}) < 2:
        emit[-1, CONTENT] = 1
        return LineModel(emit, follow)
    rng = np.random.default_rng(11)
    guests = [[lines for lines, own in whole if own != y] for y in (BOILERPLATE, CONTENT)]
    pairs = [(lines, np.full(len(lines), y)) for lines, y in whole]
    for host, y in whole:
        lines, strange = splice(host, guests[y][rng.integers(len(guests[y]))], rng)
        pairs.append((lines, np.where(strange, 1 - y, y)))
    longest = max(len(lines) for lines, _ in pairs)
    x = np.zeros((longest, len(pairs), FEATURES))
    wanted = np.zeros((longest, len(pairs), 2))
    for i, (lines, own) in enumerate(pairs):
        x[: len(lines), i] = line_features(lines)
        wanted[: len(lines), i] = np.eye(2)[own]
    real = x[:, :, -1] > 0
    hosts = np.array([y for _, y in whole] * 2)
    each = (1 / np.bincount(hosts, minlength=2))[hosts] / 2
    changes = np.einsum("tnj,tnk->tnjk", wanted[:-1], wanted[1:])
    moments = [np.full_like(emit, 1e-6), np.full_like(follow, 1e-6)]
    for _ in range(steps):
        score = x @ emit
        ahead = np.zeros((longest, len(pairs), 2))
        behind = np.zeros_like(ahead)
        ahead[0] = score[0]
        for t in range(1, longest):
            step = _log_sum(ahead[t - 1][:, :, None] + follow, 1) + score[t]
            ahead[t] = np.where(real[t][:, None], step, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            step = _log_sum(follow + (score[t + 1] + behind[t + 1])[:, None, :], 2)
            behind[t] = np.where(real[t + 1][:, None], step, 0)
        total = _log_sum(ahead[-1], 1)
        share = np.exp(ahead + behind - total[:, None]) * real[:, :, None]
        lines = each / real.sum(axis=0)
        up_emit = np.einsum("tnf,tnk,n->fk", x, wanted - share, lines, optimize=True)
        both = np.exp(
            ahead[:-1, :, :, None] + follow + (score[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        ) * real[1:, :, None, None]
        up_follow = np.einsum("tnjk,n->jk", changes - both, lines, optimize=True)
        for values, moment, up in ((emit, moments[0], up_emit), (follow, moments[1], up_follow)):
            up = up - 1e-4 * values
            moment *= 0.95
            moment += 0.05 * up**2
            values += 0.05 * up / np.sqrt(moment + 1e-8)
    return LineModel(emit, follow)


def fit_line_model(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    per_label: int = 600,
    longest: int = 6_000,
) -> LineModel:
    """Fit a model on a bounded sample of documents labelled 1 (good) or 0.

    About ``per_label`` labelled rows of each label are chosen by a hash of the
    id; those with over ``longest`` characters are left out, so that the sample
    fits in the memory of one process.
    """
    texts, marks = labelled_counts(documents, labels, id_col, text_col, label_col, per_label, longest)
    return fit_lines(texts, marks)


def labelled_counts(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    per_label: int,
    longest: int,
) -> tuple[list[TextCounts], list[int]]:
    """Counts and labels of a bounded sample of labelled documents."""
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where(
        "id is not null and label in (0, 1)"
    )
    chosen = bounded_sample(marked, "id", per_label, ["label"])
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The choice has at most a few thousand ids, whatever the corpus.
    rows = texts.where(F.length("text") <= longest).join(F.broadcast(chosen), "id").collect()
    rows.sort(key=lambda r: (str(r["id"]), r["text"]))
    return [count_text(r["text"].encode()) for r in rows], [r["label"] for r in rows]


def line_quality(text: Column, model: LineModel) -> Column:
    """Counts and content share of a text column, as a struct.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words
    in windows of eight that occur elsewhere in the text), ``content_words``
    (words in lines labelled as content), and ``line_labels`` (1 for content,
    per line with a word).  Null and blank texts have zeros and no labels.
    """

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, content_words long, line_labels array<tinyint>"
    )
    def describe(texts: pa.Array) -> pa.Array:
        counts = [count_text(t or b"") for t in texts.cast(pa.large_binary()).to_pylist()]
        labels = model.label(counts)
        fields = {
            "n_words": [c.total("words") for c in counts],
            "word_chars": [c.total("chars") for c in counts],
            "n_symbols": [c.total("symbols") for c in counts],
            "n_dup_lines": [c.total("repeated") for c in counts],
            "n_repeat_words": [c.repeat_words for c in counts],
            "content_words": [int(c.lines[:, 0] @ y) for c, y in zip(counts, labels)],
        }
        arrays = [pa.array(v, pa.int64()) for v in fields.values()]
        arrays.append(pa.array(labels, pa.list_(pa.int8())))
        return pa.StructArray.from_arrays(arrays, [*fields, "line_labels"])

    return describe(text).alias("lines")

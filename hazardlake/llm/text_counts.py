"""Counts over the words and lines of a text, the input of the quality models.

Texts are read as UTF-8.  Words are runs of other than ASCII white space;
lines end at line feeds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_CONTINUED = bytes(range(0x80, 0xC0))
#: Words of a window that is looked for elsewhere in the text.
WINDOW = 8

#: What ``line_counts`` gives for each line, in this order.
LINE_FIELDS = ("words", "chars", "distinct", "upper", "symbols", "shouts", "digits", "stops", "repeated")


@dataclass(frozen=True)
class TextCounts:
    """``lines`` has a row per line with a word and a column per LINE_FIELDS."""

    lines: np.ndarray
    repeat_words: int

    @property
    def totals(self) -> np.ndarray:
        return self.lines.sum(axis=0)

    def total(self, field: str) -> int:
        return int(self.lines[:, LINE_FIELDS.index(field)].sum())


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of consecutive words found elsewhere in the
    text too."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for offset in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[offset : offset + count]
        windows ^= windows >> np.uint64(29)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(np.isin(windows, twice))
    edges[found] += 1
    edges[found + WINDOW] -= 1
    return int((np.cumsum(edges)[:-1] > 0).sum())


def count_text(raw: bytes) -> TextCounts:
    """Counts of one whole text."""
    seen: set[bytes] = set()
    rows, words = [], []
    for line in raw.split(b"\n"):
        own = line.split()
        if not own:
            continue
        words += own
        solid = b"".join(own)
        size = len(solid)
        rows.append(
            (
                len(own),
                size if solid.isascii() else len(solid.translate(None, _CONTINUED)),
                len(set(own)),
                size - len(solid.translate(None, _UPPER)),
                size - len(solid.translate(None, SYMBOLS)),
                solid.count(b"!"),
                size - len(solid.translate(None, _DIGITS)),
                solid.count(b"."),
                line in seen,
            )
        )
        seen.add(line)
    lines = np.array(rows, np.int64).reshape(-1, len(LINE_FIELDS))
    return TextCounts(lines, repeated_words(words))

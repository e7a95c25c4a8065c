"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``q``, at least
four periods long, that no neighbouring word extends.

Periods are searched by size, from each power of two ``b`` to the next.  A run
of such a period holds whole blocks of ``b`` words, and each of them comes
again one period later.  For every block that can repeat, the sum of squared
differences to the words ``b`` to ``2b - 1`` places later is computed for all
these distances at once, as a convolution by a number-theoretic transform.
Sums are exact modulo a prime, so no occurrence is missed; where one is zero,
the words themselves are compared and the stretch is extended to both sides.
The work grows with the length of a text times its logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A prime with roots of unity of order 2**27, and a generator of all its residues.
PRIME = 2013265921
GENERATOR = 31
#: Periods that a stretch must hold, and its least number of words.
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Words that are searched together; a longer text is searched alone.
WORDS_PER_SEARCH = 1 << 18

_P = np.uint64(PRIME)
RUN_TYPE = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, PRIME - 2, PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(root, len(powers), PRIME)) % _P])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        low, high = np.moveaxis(rows.reshape(count, -1, 2, half), 2, 0)
        rows = np.stack([(low + high) % _P, (low + _P - high) * _roots(half, False) % _P], 2)
        half //= 2
    return rows.reshape(count, size)


def _transform_back(rows: np.ndarray) -> np.ndarray:
    count, size = rows.shape
    half = 1
    while half < size:
        low, high = np.moveaxis(rows.reshape(count, -1, 2, half), 2, 0)
        high = high * _roots(half, True) % _P
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P], 2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, PRIME - 2, PRIME)) % _P


def block_matches(words: np.ndarray, starts: np.ndarray, block: int) -> np.ndarray:
    """For the block at each start, whether it may come again ``block + j``
    words later, for ``j`` below ``block``: true where the sum of squared
    differences is zero modulo the prime.

    ``words`` must reach ``3 * block - 1`` words beyond every start.
    """
    own = words[starts[:, None] + np.arange(block)]
    later = words[starts[:, None] + np.arange(block, 3 * block - 1)]
    padded = np.zeros((2, len(starts), 2 * block), np.uint64)
    padded[0, :, :block] = own[:, ::-1]
    padded[1, :, : 2 * block - 1] = later
    # Places below ``block - 1`` wrap around; the wanted ones do not.
    products = _transform_back(_transform(padded[0]) * _transform(padded[1]) % _P)[:, block - 1 : 2 * block - 1]
    sums = np.zeros((len(starts), 2 * block), np.uint64)
    np.cumsum(later * later % _P, axis=1, out=sums[:, 1:])
    squares = (own * own % _P).sum(axis=1)[:, None] + sums[:, block:] - sums[:, :block]
    return squares % _P == 2 * products % _P


def _next_places(words: np.ndarray) -> np.ndarray:
    """How many places later each word comes again."""
    order = np.argsort(words, kind="stable")
    found = np.full(len(words), len(words))
    again = words[order[1:]] == words[order[:-1]]
    found[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return found


def _edge(words: np.ndarray, start: int, period: int, step: int) -> int:
    """The first place from ``start`` on, in direction ``step``, whose word
    differs from that one period later."""
    place, width = start, 8
    while True:
        stop = place + step * width
        low, high = (place, min(stop, len(words) - period)) if step > 0 else (max(stop + 1, 0), place + 1)
        differ = np.flatnonzero(words[low:high] != words[low + period : high + period])
        if len(differ):
            return low + int(differ[0] if step > 0 else differ[-1])
        if stop >= len(words) - period or stop < 0:
            return len(words) - period if step > 0 else -1
        place, width = stop, 2 * width


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a sequence of word numbers, by
    start and then period."""
    size = len(words)
    again = _next_places(words)
    padded = np.zeros(0, np.uint64)
    found: dict[tuple[int, int], int] = {}
    block = 1
    while LEAST_PERIODS * block <= size:
        # All words of a repeating block come again within the longest period,
        # and a run holds two such blocks in a row.
        blocks = size // block
        can = again[: blocks * block].reshape(blocks, block).max(axis=1) < 2 * block
        can[1:-1] &= can[:-2] | can[2:]
        can[[0, -1]] &= can[[1, -2]]
        rows = np.flatnonzero(can)
        if len(rows):
            if len(padded) < size + 3 * block:
                padded = np.concatenate([words, np.full(3 * max(block, size // 8 + 1), size)]).astype(np.uint64)
            matches = block_matches(padded, rows * block, block)
            _drop_known(matches, rows, block, found)
            for first, last, period in _chains(matches, rows, block):
                _extend(words, first, last, period, found)
        block *= 2
    runs = [(start, end - start, period) for (start, end), period in found.items() if end - start >= LEAST_WORDS]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _drop_known(matches: np.ndarray, rows: np.ndarray, block: int, found: dict) -> None:
    """Clear matches inside known runs, whose periods are below ``block``, at
    multiples of their periods: they only tell of the same run."""
    for (start, end), period in found.items():
        if end - start > 2 * block:
            inside = slice(*np.searchsorted(rows, [-(-start // block), (end - 2 * block) // block + 1]))
            distances = np.arange(-(-block // period) * period, 2 * block, period)
            ends = rows[inside, None] * block + block + distances
            matches[inside, distances[0] - block :: period] &= ends > end


def _chains(matches: np.ndarray, rows: np.ndarray, block: int) -> Iterator[tuple[int, int, int]]:
    """Neighbouring blocks that match at the same distance, as the places of
    the first and after the last word, and the distance; only those as long as
    every run of that period makes them."""
    distance, row = np.nonzero(matches.T)
    if not len(row):
        return
    places = rows[row]
    cuts = np.flatnonzero((np.diff(distance) != 0) | (np.diff(places) != 1)) + 1
    firsts, lasts = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(row)]]) - 1
    periods = distance[firsts] + block
    least = ((LEAST_PERIODS - 1) * periods - block + 1) // block
    for i in np.flatnonzero(lasts - firsts + 1 >= least):
        yield int(places[firsts[i]]) * block, (int(places[lasts[i]]) + 1) * block, int(periods[i])


def _extend(words: np.ndarray, first: int, last: int, period: int, found: dict) -> None:
    """Extend a chain of blocks as far as words repeat, and note the run."""
    if not np.array_equal(words[first:last], words[first + period : last + period]):
        return  # equal modulo the prime only
    start = _edge(words, first, period, -1) + 1
    end = _edge(words, last, period, 1) + period
    if end - start >= LEAST_PERIODS * period:
        found[start, end] = min(period, found.get((start, end), period))


def _texts_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, all searched as one sequence in which a number that
    occurs nowhere else stands between texts."""
    numbers: dict[bytes | int, int] = {}
    begins, codes = [], []
    for i, text in enumerate(texts):
        begins.append(len(codes))
        codes += [numbers.setdefault(word, len(numbers)) for word in text]
        codes.append(numbers.setdefault(i, len(numbers)))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = find_runs(np.array(codes, np.int64))
    owners = np.searchsorted(begins, [start for start, _, _ in found], "right") - 1
    for owner, (start, length, period) in zip(owners, found):
        runs[owner].append((start - begins[owner], length, period))
    return runs


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """Runs of each text, as a struct.

    ``n_words``; ``runs``, each with ``start`` (number of its first word, from
    0), ``length`` and ``period`` in words, by start and then period; and
    ``collapsed``, the words joined by single spaces, without those that a run
    has after its first period.  Words are separated by ASCII white space.
    Null and blank texts have no words, no runs and an empty collapsed text.
    """

    @F.arrow_udf(RUN_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        words, runs, waiting = [], [], 0
        for text in texts.cast(pa.large_binary()):
            words.append((text.as_py() or b"").split())
            waiting += len(words[-1])
            if waiting >= WORDS_PER_SEARCH:
                runs += _texts_runs(words[len(runs) :])
                waiting = 0
        runs += _texts_runs(words[len(runs) :])
        each = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        return pa.StructArray.from_arrays(
            [
                pa.array(map(len, words), pa.int64(), size=len(words)),
                pa.array([[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs], pa.list_(each)),
                pa.array(map(collapse, words, runs), pa.binary(), size=len(words)).cast(pa.string()),
            ],
            ["n_words", "runs", "collapsed"],
        )

    return search(text)

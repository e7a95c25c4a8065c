"""Periodic runs against a comparison of every word with every later one."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazardlake.llm import runs


def all_runs(words):
    """Every run, found by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + period - start >= max(6, 4 * period) and i > start:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def dropped(words, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


pieces = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 7), st.integers(0, 8))


@settings(max_examples=400, deadline=None)
@given(st.lists(pieces, max_size=6))
def test_runs_equal_brute_force(parts):
    words = [w for unit, times, more in parts for w in unit * times + unit[:more]]
    assert runs.find_runs(np.array(words, np.int64)) == all_runs(words)


def test_zero_sums_are_exactly_the_equal_blocks():
    rng = np.random.default_rng(5)
    for block in (1, 2, 8, 32):
        words = np.concatenate([np.tile(rng.integers(0, 3, block + 1), 9), np.full(3 * block, 9)]).astype(np.uint64)
        starts = np.arange(0, 5 * block, block)
        want = [[np.array_equal(words[s : s + block], words[s + d : s + d + block]) for d in range(block, 2 * block)] for s in starts]
        assert np.array_equal(runs.block_matches(words, starts, block), want)


def test_texts(spark):
    rng = np.random.default_rng(1)
    plain = " ".join(f"w{i}" for i in rng.integers(0, 30, 2000))
    texts = [
        None, "", " \n\t", "one", "a a a a a", "a a a a a a", "x\ta b\na b  a b a b a c",
        plain, plain + " p q r" * 900 + " é é é é é é é", "a b c d e f g " * 5000 + "a b", "  " * 7,
        "same same same same same same", "same same same same same same",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    found = docs.select("doc_id", runs.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*").collect()
    assert len(found) == len(texts)
    for r in found:
        words = [w.decode() for w in (texts[r.doc_id] or "").encode().split()]
        want = [(0, 35002, 7)] if len(words) > 30000 else all_runs(words)
        assert r.n_words == len(words)
        assert [tuple(x) for x in r.runs] == want
        assert r.collapsed == dropped(words, want)
    assert docs.where("false").select(runs.periodic_runs(F.col("text"))).count() == 0


def test_texts_searched_together_stay_apart(monkeypatch, spark):
    texts = [b"a a a a".split(), b"a a a a a a a".split(), [], b"a a".split()]
    assert runs._texts_runs(texts) == [[], [(0, 7, 1)], [], []]

"""Shared passages against a brute-force search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hazardlake.llm.contamination import contamination, documents_with_hits, shared_spans

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def naive(docs, items, span):
    windows = {}
    for i, text in items:
        words = tokens(text)
        n = min(span, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(str(i))
    out = []
    for i, text in docs:
        words, hit, found = tokens(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= own
        out.append((i, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("span", [4, 10])
def test_equals_brute_force(spark, span):
    rng = random.Random(span)
    word = lambda: rng.choice(["a", "b", "The", "É", "é", "x1"])
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(i, text(rng.randrange(0, 30))) for i in range(25)] + [(90, None), (91, ""), (92, "b The"), (93, "b The")]
    docs = [(i, text(rng.randrange(0, 60))) for i in range(120)]
    docs += [(500 + i, f"{text(9)} {items[i][1]} {text(9)}") for i in range(25)]
    docs += [(800, None), (801, ""), (802, "a " * 30_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as run1", "2 as n_words")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = contamination(frame, bench, span=span).collect()
    assert sorted((tuple(r) for r in got), key=str) == naive(docs, items, span)


def test_greek_capitals_with_other_punctuation(spark):
    docs = spark.createDataFrame([(1, "x ΟΔΟΣ.ΑΒΓ ΔΕΖ y")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "ΟΔΟΣ ΑΒΓ ΔΕΖ")], "item_id long, text string")
    assert [tuple(r) for r in contamination(docs, items).collect()] == [(1, 5, 3, ["5"])]


def test_empty_tables_share_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)
    assert [tuple(r) for r in contamination(docs, none).collect()] == [(1, 3, 0, [])]
    assert shared_spans(docs.limit(0), none).collect() == []


def test_rows_with_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame(
        [(1, "one two three four"), (1, "zero one two three"), (1, "else"), (None, "two three"), (None, None)],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(5, "One two"), (6, "one TWO"), (7, "four")], "item_id long, text string")
    got = sorted((r.n_words, r.n_hit, r["items"]) for r in contamination(docs, items).collect())
    assert got == [(0, 0, []), (1, 0, []), (2, 0, []), (4, 2, ["5", "6"]), (4, 3, ["5", "6", "7"])]
    assert documents_with_hits(docs, items, "text").count() == 2

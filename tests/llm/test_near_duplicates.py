"""SimHash groups and components against brute force."""

import itertools
import random

import pytest
import xxhash

from hazardlake.llm import simhash
from hazardlake.llm.components import connected_components


def naive_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    if not words:
        return 0
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def naive_groups(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {n: top(n) for n in nodes}


def test_masks_cover_every_pair_within_the_radius():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for a, b in itertools.combinations_with_replacement(range(64), 2):
        assert any(not mask >> a & 1 and not mask >> b & 1 for mask in masks)


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b C d é É " * 40, "a" * 100_000, "x y z " * 70_000])
def test_fingerprints(text):
    got = simhash.text_fingerprint(text.encode() if text is not None else None)
    assert got == naive_fingerprint(text if text is None or len(text) < 200_000 else "x y z " * 70_000)


def test_linked_fingerprints_find_all_groups(spark):
    rng = random.Random(4)
    values = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 9)):
            values.add(value)
            for _ in range(rng.randrange(1, 4)):
                value ^= 1 << rng.randrange(64)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "v long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    assert {v: found.get(v, v) for v in signed} == naive_groups(signed, near)


def test_groups_of_documents(spark):
    base = " ".join(f"word{i}" for i in range(300))
    # Made-up texts: copies, a near copy, blanks, a null id and repeated rows.
    rows = [(5, base), (3, base), (9, base + " more"), (7, None), (2, "  "), (8, "alone here"), (8, "alone here"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as fingerprint", "2 as component_id")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect())
    prints = {i: naive_fingerprint(t) for i, t in rows if i is not None}
    want = naive_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert got == sorted([*want.items(), (8, 8), (0, 0)])
    assert want[5] == want[3] == 3 and want[7] == 2
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (100, 101), (101, 100)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}

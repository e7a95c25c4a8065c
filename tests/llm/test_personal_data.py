"""Personal data: patterns against their plain definitions, the random field
against trying all labels, and both on texts.  All data here are made up."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazardlake.llm import jobs
from hazardlake.llm import personal_data as pd


@pytest.fixture(scope="module")
def model():
    return pd.fit_spans()


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    """The patterns as they are defined, each read from left to right."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = []
    for order, (kind, (pattern, valid)) in enumerate(rules.items()):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text) if valid(m)]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


parts = ["a@b.co", "a@b", ".c-d_e", "@", "x", ".", "1.2.3.4", "300.1", "0", " ", "-", "+", "+49 30 123456", "(", ")", "é",
         "4111 1111 1111 1111", "4111-1111-1111-1112", "123456789012", "0255.0.0001.9", "_", "%", "12", "\n"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(parts), max_size=14))
def test_patterns(pieces):
    text = "".join(pieces)
    assert pd.usual_spans(text) == plain_spans(text)


def test_labels_are_the_best_of_all(model):
    rng = np.random.default_rng(2)
    follow = model.follow

    def score(labels, scores):
        path = [0, *labels, 0]
        return scores[np.arange(len(labels)), labels].sum() + follow[path[:-1], path[1:]].sum()

    for size in (1, 2, 3, 4):
        for _ in range(15):
            scores = rng.normal(size=(size, len(follow))) * 4
            best = max(score(list(y), scores) for y in product(range(len(follow)), repeat=size))
            assert np.isclose(score(model.label(scores), scores), best)


# Notations that the training sentences do not contain in these words.
UNUSUAL = {
    "Please write to maria dot lopez at mail dot example dot org today": [("email", "maria dot lopez at mail dot example dot org")],
    "or use peter(at)example.org instead": [("email", "peter(at)example.org")],
    "traffic from 172[.]16[.]254[.]1 was dropped": [("ip", "172[.]16[.]254[.]1")],
    "Ring (617) 555-0123, then wait": [("phone", "(617) 555-0123")],
    "call 303-555-0155 or 808-555-0166.": [("phone", "303-555-0155"), ("phone", "808-555-0166")],
    "charged to 5500.0000.0000.0004 in June": [("card", "5500.0000.0000.0004")],
    "charged to 5500.0000.0000.0005 in June": [],
    "Meet at noon, dot the line and look at section 4.3.2 of 12-14 items": [],
    "1 2 3 4 5 6 7 8 9 10 11 12": [],
}


def test_unusual_notations(model):
    for text, want in UNUSUAL.items():
        assert [(kind, text[a:b]) for a, kind, b in model.spans(text)] == want


def test_texts(spark, model):
    texts = [None, "", " ", "é +1 (212) 555-0187 é a@b.de", "a@b.de or jo at example dot org", "plain words " * 20000 + "a@b.de", "same a@b.de", "same a@b.de"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit(1))
    rows = docs.select("doc_id", pd.personal_data(F.col("text"), model).alias("spans")).collect()
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.usual) for s in r.spans] for r in rows}
    mail = ("email", "a@b.de", True)
    assert got == {0: [], 1: [], 2: [], 3: [("phone", "+1 (212) 555-0187", True), mail],
                   4: [mail, ("email", "jo at example dot org", False)], 5: [mail], 6: [mail], 7: [mail]}
    assert docs.where("false").select(pd.personal_data(F.col("text"), model)).count() == 0


def test_document_query(spark, small):
    import hashlib

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = jobs.find_personal_data(spark, small).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r.doc_id])
        joined = ",".join(f"{kind}:{a}:{b}" for a, kind, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for _, k, _ in want) for kind in pd.KINDS)
        assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))

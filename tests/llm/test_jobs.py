"""Named corpus queries on a small made-up folder, against plain Python."""

import hashlib
import zlib

import numpy as np
import pytest

from hazardlake.llm import jobs

WORDS = {
    "en": "the house with water and then some other thing was there".split(),
    "de": "das haus mit wasser und dann noch eine andere sache war dort".split(),
}
ITEM = "one two three four five six seven eight nine ten eleven twelve"
NOTICE = "Licensed under the Apache License, Version 2.0."
#: Texts by id: null, empty, without a letter, a tie of equal texts, a benchmark passage and a licence.
ODD = {
    1000: None, 1001: "", 1002: "12 ½ %", 1003: "same old text", 1004: "same old text",
    1005: f"Before it. {ITEM.upper()} after", 1006: f"Read this.\n{NOTICE}", 1007: "a b\na b\n\n# $",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(8)
    texts, labels = {}, []
    for i in range(400):
        lang = ("en", "de")[i % 2]
        lines = [" ".join(rng.choice(WORDS[lang], 12)) + "." for _ in range(4)]
        good, toxic = int(i // 2 % 2), int(i // 4 % 3 == 0)
        if not good:
            lines = [line.upper().replace(" ", "!! ") for line in lines]
        # A made-up insult marks toxic texts.
        texts[i] = ("\n".join(lines) + " zurgelwump" * toxic, lang)
        labels.append((i, good, toxic))
    texts |= {i: (text, None) for i, text in ODD.items()}
    path = tmp_path_factory.mktemp("corpus")
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).coalesce(2).write.parquet(str(path / name))
    rows = [(i, text, lang, "web", len(text or "")) for i, (text, lang) in texts.items()]
    write(rows, "doc_id long, text string, lang string, source string, n_chars int", "documents.parquet")
    write(labels, "doc_id long, quality int, toxic int", "labels.parquet")
    write([("i1", ITEM), ("i2", "never seen"), ("i3", None)], "item_id string, text string", "benchmark.parquet")
    return str(path), {i: text for i, (text, _) in texts.items()}, {i: (good, toxic) for i, good, toxic in labels}


def rows_by_id(found, texts):
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == set(texts) and found.count() == len(texts)
    return rows


def in_fold(doc_id, folds, fold):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@pytest.mark.parametrize(
    "query, label, folds, fold", [(jobs.score_quality, 0, 3, 1), (jobs.score_toxicity, 1, 5, 0)]
)
def test_scores(spark, folder, query, label, folds, fold):
    path, texts, labels = folder
    rows = rows_by_id(query(spark, path), texts)
    for i, row in rows.items():
        assert row.held_out == in_fold(i, folds, fold)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)
    unseen = [i for i in labels if rows[i].held_out]
    assert np.mean([rows[i].predicted == labels[i][label] for i in unseen]) > 0.95


def test_languages(spark, folder):
    path, texts, labels = folder
    rows = rows_by_id(jobs.identify_languages(spark, path), texts)
    assert all(r.held_out == in_fold(i, 3, 1) and 0 <= r.score <= 1 for i, r in rows.items())
    assert {rows[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}
    assert np.mean([rows[i].lang_pred == ("en", "de")[i % 2] for i in labels if rows[i].held_out]) > 0.97


def test_line_filter(spark, folder):
    path, texts, labels = folder
    rows = rows_by_id(jobs.filter_by_lines(spark, path), texts)
    for i, row in rows.items():
        words = (texts[i] or "").split()
        lines = [x for x in (texts[i] or "").split("\n") if x.split()]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in texts[i] or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 20 or 100 * row.n_repeat_words > 30 * len(words))
        assert not (row.kept and row.base_failed)
    assert np.mean([rows[i].kept == bool(good) for i, (good, _) in labels.items()]) > 0.95


def test_shared_passages(spark, folder):
    path, texts, _ = folder
    rows = rows_by_id(jobs.benchmark_contamination(spark, path), texts)
    digest = lambda items: hashlib.sha256(items.encode()).hexdigest()
    assert {i for i, r in rows.items() if r.contaminated} == {1005}
    assert rows[1005][1:] == (15, 12, 1, digest("i1"), True)
    assert rows[1000][1:] == (0, 0, 0, digest(""), False)


def test_near_duplicates_and_licences(spark, folder):
    path, texts, _ = folder
    rows = rows_by_id(jobs.near_duplicate_documents(spark, path), texts)
    assert rows[1000].fingerprint == rows[1001].fingerprint == "0" * 16
    assert rows[1003].component_id == rows[1004].component_id == 1003
    assert rows[1000].component_id == rows[1001].component_id
    found = rows_by_id(jobs.document_licences(spark, path), texts)
    assert {i: r.licences for i, r in found.items() if r.licences} == {1006: ["Apache-2.0"]}


def test_encoding_against_the_tokenizers_library(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    path, texts, _ = folder
    model = tokenizers.Tokenizer.from_str(jobs.vocabulary())
    model.no_truncation()
    model.no_padding()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, row in rows_by_id(jobs.encode_documents(spark, path), texts).items():
        ids = model.encode(texts[i] or "", add_special_tokens=False).ids
        decoded = model.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(decoded))


def test_pages(spark, tmp_path):
    # Made-up pages: an article with a menu, the same again, an empty one and none.
    page = "<body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>Some  main &amp; text.</p></article></body>"
    rows = [(4, "u4", page), (2, "u2", page), (7, "u7", ""), (9, "u9", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r[1:] for r in jobs.extract_pages(spark, str(tmp_path)).collect()}
    text = "Title Some main & text."
    assert found == {4: ("u4", text, len(text)), 2: ("u2", text, len(text)), 7: ("u7", "", 0), 9: ("u9", "", 0)}
    records = {r.page_id: r for r in jobs.archive_pages(spark, str(tmp_path)).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in records.items()} == {
        2: (len(page), "response", None), 4: (len(page), "revisit", 2), 7: (0, "response", None), 9: (0, "revisit", 7),
    }

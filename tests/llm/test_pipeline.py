"""Stages of the corpus pipeline on repeated and missing ids."""

import random

import corpus_pipeline


def words(name, count=60):
    return " ".join(f"{name}{i}" for i in range(count))


def test_one_document_of_each_group_stays(spark):
    # Made-up texts: a replayed row, an id with two texts, and missing ids.
    rows = [
        (1, words("a")), (1, words("a")), (2, words("a")), (None, words("a")),
        (3, words("b")), (3, words("c")), (3, words("a")),
        (None, words("d")), (None, words("d")), (None, words("e")),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted((r.text[0], r.doc_id) for r in kept.collect())
    assert got == [("a", 1), ("b", 3), ("c", 3), ("d", None), ("e", None)]


def test_benchmark_passages_are_dropped_without_an_id(spark, tmp_path):
    items = spark.createDataFrame([(7, words("a", 12))], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, words("a")), (None, words("a")), (None, words("b")), (1, words("c")), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(((r.text or "-")[0], r.doc_id) for r in kept) == [("-", 2), ("b", None), ("c", 1)]


def test_all_stages(spark, tmp_path):
    # Made-up corpus: two languages, an insult in every third text, and odd rows.
    rng = random.Random(6)
    known = {"en": "the house with water and then some other thing".split(), "de": "das haus mit wasser und dann noch etwas".split()}
    rows, labels = [], []
    for i in range(300):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choice(known[lang]) for _ in range(40)) + " zurgelwump" * (i % 3 == 0)
        rows.append((i, text, lang, "kept", i))
        labels.append((i, int(i % 3 == 0)))
    passage = " ".join(rng.choice(known["en"]) for _ in range(12))
    odd = {900: None, 901: "", 902: "12 %", 903: rows[1][1], 904: f"the house {passage} and water", 905: "the house with water " * 20_000}
    rows += [(i, text, None, "odd", i) for i, text in odd.items()]
    schema = "doc_id long, text string, lang string, _key string, _toxicity long"
    write = lambda table, columns, name: spark.createDataFrame(table, columns).write.parquet(str(tmp_path / name))
    write(rows, schema, "documents.parquet")
    write(labels, "doc_id long, toxic int", "labels.parquet")
    write([("a", passage)], "item_id string, text string", "benchmark.parquet")
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert set(kept.collect()) <= set(docs.collect()), name
        assert not stage(spark, docs.limit(0), str(tmp_path)).collect(), name
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(300) if i % 3}
    assert len(clean - set(found)) <= 2 and not {i for i in found if i < 300} - clean
    assert {i for i in found if i >= 900} == {905}
    assert all(r.n_tokens == len(r.ids) > 0 for r in found.values())

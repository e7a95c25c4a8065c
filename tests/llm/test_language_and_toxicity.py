"""Models fitted on small made-up corpora, and their odd inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazardlake.llm import language, toxicity
from hazardlake.llm.columns import bounded_sample, held_out

# Made-up sentences from a few words of each language.
WORDS = {
    "en": "the house with water and then some other thing was there".split(),
    "de": "das haus mit wasser und dann noch eine andere sache war dort".split(),
    "fr": "la maison avec eau et puis une autre chose etait toujours".split(),
}


def sentence(lang, rng, n=30):
    return " ".join(rng.choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(360):
        lang = ("en", "de", "fr")[i % 3]
        text = sentence(lang, rng)
        # A made-up insult marks every third text.
        if i // 3 % 3 == 0:
            text += " zurgelwump"
        rows.append((i, text, lang, int(i // 3 % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(3).cache()


ODD = [(0, None), (1, ""), (2, "12 %%"), (3, "the water " * 60_000), (4, "the house with water"), (4, "the house with water")]


def odd_rows(spark):
    """Null, empty and very long texts, repeated rows, and a column named like a result."""
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("language", F.lit(1)).withColumn(
        "toxicity", F.lit(2)
    )


def test_language_of_unseen_texts(spark, corpus):
    unseen = held_out("doc_id", 3, 1)
    model = language.fit_language_model(corpus.where(~unseen))
    rows = corpus.where(unseen).select("lang", language.identify_language(F.col("text"), model).alias("found")).collect()
    assert len(rows) > 50
    assert np.mean([r.lang == r.found.lang for r in rows]) > 0.97
    assert all(r.found.accepted for r in rows)


def test_language_of_odd_texts(spark, corpus):
    model = language.fit_language_model(corpus)
    found = odd_rows(spark).select("doc_id", language.identify_language(F.col("text"), model).alias("f"))
    rows = sorted((r.doc_id, r.f.lang, r.f.accepted) for r in found.collect())
    assert rows == [(0, "und", False), (1, "und", False), (2, "und", False), (3, "en", True), (4, "en", True), (4, "en", True)]
    foreign = spark.createDataFrame([("совсем другой язык и другие буквы",)], "text string")
    assert not foreign.select(language.identify_language(F.col("text"), model).accepted.alias("a")).first().a


def test_no_training_rows(spark, corpus):
    none = corpus.limit(0)
    model = language.fit_language_model(none)
    assert corpus.select(language.identify_language(F.col("text"), model).lang.alias("x")).distinct().collect() == [("und",)]
    mild = toxicity.fit_toxicity_model(none, none)
    assert {r.s < 0.5 for r in corpus.select(toxicity.toxicity(F.col("text"), mild).alias("s")).collect()} == {True}
    assert none.select(toxicity.toxicity(F.col("text"), mild)).count() == 0


def test_toxicity_of_unseen_texts(spark, corpus):
    unseen = held_out("doc_id", 5, 0)
    model = toxicity.fit_toxicity_model(corpus.where(~unseen), corpus.where(~unseen).select("doc_id", "toxic"))
    scored = corpus.select("toxic", unseen.alias("unseen"), toxicity.toxicity(F.col("text"), model).alias("score"))
    rows = [r for r in scored.collect() if r.unseen]
    assert np.mean([(r.score >= 0.5) == r.toxic for r in rows]) > 0.97
    odd = odd_rows(spark).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.s < 0.5 for r in odd)
    assert all(r.s == 0 for r in odd if r.doc_id < 3)


def test_bounded_sample_takes_small_groups_whole(spark):
    rows = spark.range(5000).withColumn("kind", F.when(F.col("id") < 20, "few").otherwise("many"))
    counts = {r.kind: r["count"] for r in bounded_sample(rows, "id", 500, ["kind"]).groupBy("kind").count().collect()}
    assert counts["few"] == 20
    assert 400 < counts["many"] < 600


def test_fractions_and_circled_numbers_are_no_letters():
    assert not any(map(language.has_letter, ["", "½ ² ① 12 _ 三"[:-1], "Ⅷ", "٣"]))
    assert all(map(language.has_letter, ["½ a", "é", "三", "ª"]))


def test_long_clean_texts_are_judged_like_short_ones():
    rng = np.random.default_rng(4)
    # Made-up insults, and words that toxic texts merely prefer.
    def text(toxic, words):
        found = [str(w) for w in rng.choice(WORDS["en"], words)]
        for at in rng.integers(0, words, max(1, words // 60)):
            found[at] = f"hint{rng.integers(40)}" if toxic or rng.random() < 0.3 else found[at]
        return " ".join(found + ["zurgelwump"] * toxic)

    def texts(count, words):
        return [text(i % 2, words) for i in range(count)], [i % 2 for i in range(count)]

    short, marks = texts(600, 40)
    model = toxicity.fit_texts(short, marks, ["en"] * len(short))
    toxicity.calibrate_long_texts(model, *texts(60, 2500), long_from=2000)
    for words in (40, 2500):
        unseen, truth = texts(100, words)
        wrong = (toxicity.text_logits(model, unseen) > model.thresholds(unseen)) != np.array(truth, bool)
        assert wrong.mean() <= 0.03

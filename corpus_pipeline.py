"""Prepare a corpus for language-model training: from raw documents to tokens.

The stages, in order: keep texts in a recognised language, drop toxic texts,
keep one document of each group of near-duplicates, drop documents that repeat
benchmark passages, and encode what is left.  Each stage takes
``(spark, docs, sf_dir)``, works on everything that the stage before it kept,
and returns a DataFrame; ``run`` writes each result as Parquet in the shared
folder and gives the files to the next stage.  Repeated rows are single
documents of their own until near-duplicates are dropped, a null text is an
empty one, further columns are kept whatever their names, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm import bpe, contamination, language, simhash, toxicity
from hazardlake.llm.columns import hand_out_texts
from hazardlake.llm.jobs import vocabulary
from hazardlake.session import scratch_location
from hazardlake.sources.tables import read_table


def _free_name(docs: DataFrame) -> str:
    """A column name that the documents do not have."""
    return "_" + max((c.lower() for c in docs.columns), key=len)


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those unlike every language that
    the documents themselves name."""
    hand_out_texts(spark)
    model = language.fit_language_model(docs)
    name = _free_name(docs)
    found = docs.withColumn(name, language.identify_language(F.col("text"), model))
    return found.where(F.col(name)["accepted"]).drop(name)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones calls toxic."""
    hand_out_texts(spark)
    model = toxicity.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    name = _free_name(docs)
    scored = docs.withColumn(name, toxicity.toxicity(F.col("text"), model))
    return scored.where(F.col(name) < 0.5).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest
    id, or one without an id if no other is in the group."""
    hand_out_texts(spark)
    # Ids may be repeated or missing, so a document is known by its text as well.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _text_digest().alias("digest"))
    name = _free_name(docs)
    keyed = docs.withColumn(name, key)
    groups = simhash.near_duplicates(keyed.select(name, "text"), name, words=3, radius=2)
    kept = keyed.join(groups.where(F.col(name) == F.col("component_id")).select(name), name, "left_semi")
    return kept.dropDuplicates([name]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item,
    whether or not they have an id."""
    name = _free_name(docs)
    keyed = docs.withColumn(name, _text_digest())
    benchmark = read_table(spark, sf_dir, "benchmark")
    hit = contamination.documents_with_hits(keyed.select(name, "text"), benchmark, name, span=10)
    return keyed.join(hit, name, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    hand_out_texts(spark)
    encoded = docs.select("doc_id", bpe.encode(F.col("text"), vocabulary()).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_location(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

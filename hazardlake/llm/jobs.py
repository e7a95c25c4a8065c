"""Named queries over a folder of corpus tables.

Each takes ``(spark, folder)``, applies one operator of this package to its
whole table and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlake.llm import (
    bpe,
    contamination as shared,
    html_text,
    language,
    licences,
    line_quality,
    personal_data,
    quality,
    simhash,
    toxicity,
    warc,
)
from hazardlake.llm.columns import hand_out_texts, held_out
from hazardlake.session import scratch_location
from hazardlake.sources.tables import read_table


def vocabulary(folder: str | None = None) -> str:
    """The vocabulary used to encode the corpus, from ``folder`` or from the
    folder that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A table of long texts, to be handed to Python workers in small batches."""
    hand_out_texts(spark)
    return read_table(spark, folder, name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _texts(spark, folder, "pages")
    model = html_text.fit_block_model(pages)
    found = pages.select("page_id", "url", html_text.main_text(F.col("html"), model))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of ids and text show
    whether two runs or two tokenizers agree."""
    spec = vocabulary()
    ids = _texts(spark, folder).select("doc_id", bpe.encode(F.col("text"), spec).alias("ids"))
    return ids.select("doc_id", "ids", bpe.decode(F.col("ids"), spec).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its group of near-duplicates."""
    found = simhash.near_duplicates(_texts(spark, folder), words=3, radius=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen a fifth of the
    labels, those marked ``held_out``."""
    documents = _texts(spark, folder)
    unseen = held_out("doc_id", 5, 0)
    model = toxicity.fit_toxicity_model(
        documents.where(~unseen), read_table(spark, folder, "labels").where(~unseen)
    )
    scored = documents.select(
        "doc_id", unseen.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark
    items, and of which items."""
    found = shared.contamination(
        _texts(spark, folder), read_table(spark, folder, "benchmark"), span=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen a third of
    them, those marked ``held_out``."""
    documents = _texts(spark, folder)
    unseen = held_out("doc_id", 3, 1)
    model = language.fit_language_model(documents.where(~unseen))
    return documents.select(
        "doc_id", unseen.alias("held_out"), language.identify_language(F.col("text"), model)
    ).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def filter_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, and whether it is worth keeping: long enough,
    without much repetition, and with at least half of its words in lines that
    the line model takes for content."""
    documents = _texts(spark, folder)
    model = line_quality.fit_line_model(documents, read_table(spark, folder, "labels"))
    found = documents.select("doc_id", line_quality.line_quality(F.col("text"), model)).select("doc_id", "lines.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (2 * F.col("content_words") >= F.col("n_words"))).alias("kept"),
        "content_words",
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document states."""
    return licences.licences(_texts(spark, folder))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, each distinct payload once, and
    report the records as read back."""
    path = scratch_location(spark, "warc")
    warc.write_archives(warc.page_records(_texts(spark, folder, "pages")), path)
    # Records of pages without an id have names of another kind.
    page = lambda column: F.when(
        F.startswith(F.col(column), F.lit("urn:page:")), F.substring_index(column, ":", -1).cast("long")
    )
    return warc.read_archives(spark, path, warc.HEADERS).select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that has not seen a third of the
    labels, those marked ``held_out``."""
    documents = _texts(spark, folder)
    unseen = held_out("doc_id", 3, 1)
    model = quality.fit_quality_model(
        documents.where(~unseen), read_table(spark, folder, "labels").where(~unseen)
    )
    scored = documents.select(
        "doc_id", unseen.alias("held_out"), quality.quality(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and a digest for those
    in usual notations, and the places of all."""
    model = personal_data.fit_spans()
    found = _texts(spark, folder).select("doc_id", personal_data.personal_data(F.col("text"), model).alias("found"))
    usual = F.filter("found", lambda s: s["usual"])
    places = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    kinds = F.transform(usual, lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, lambda found: found == F.lit(kind))).cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "doc_id", *counts, _sha256(places(usual)).alias("base_sha256"), places(F.col("found")).alias("spans")
    )

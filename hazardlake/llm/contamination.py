"""Passages that documents share with benchmark items, found by winnowing.

Every text is turned into hashes of runs of ``GRAM`` consecutive words.  Of the
runs in each window of ``span`` words, only the one with the least hash is kept
as a fingerprint.  Two texts that share a span of ``span`` words share that
window, and so its fingerprint: no shared span can be missed.  Documents whose
fingerprints meet an item's are read again, and each hit is extended to the
whole window around it, which must agree as well.

Everything runs on built-in array functions, joins and aggregates.  Runs of
words are hashed by doubling: hashes of pairs make those of fours, and so on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a run whose hash may become a fingerprint.
GRAM = 8
#: Bits of the map that finds where items shorter than a window may begin.
BITS = 1 << 18

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What separates words: ASCII characters other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of letters, digits and non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def exact_words(text: Column) -> Column:
    """Words with A to Z, and no other letters, in lower case."""
    return words(F.translate(text, _UPPER, _UPPER.lower()))


def _loose_words(text: Column) -> Column:
    """Words with every letter in lower case.  A capital sigma's lower-case form
    depends on what follows the word, so both forms count as one."""
    return words(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def _later(values: Column, by: int) -> Column:
    return F.slice(values, F.lit(by + 1), F.greatest(F.size(values) - by, F.lit(0)))


def _paired(a: Column, b: Column) -> Column:
    """Combined hash of what starts at each word and what starts later."""
    return F.zip_with(a, b, lambda x, y: F.xxhash64(x, y))


def _with_runs(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``run1``, ``run2``, ... for ``lengths`` and what they are made of:
    per word of ``run1``, the hash of the run that starts there.  Runs over the
    end have hashes too; they may cause a vain look, never a miss."""
    done = {1}

    def add(df: DataFrame, length: int) -> DataFrame:
        if length in done:
            return df
        half = 1 << (length - 1).bit_length() - 1
        df = add(add(df, half), length - half)
        done.add(length)
        return df.withColumn(
            f"run{length}", _paired(F.col(f"run{half}"), _later(F.col(f"run{length - half}"), half))
        )

    for length in lengths:
        df = add(df, length)
    return df


def _with_fingerprints(df: DataFrame, span: int) -> DataFrame:
    """Add ``least``: for each window of ``span`` words, the least hash of the
    runs in it."""
    gram = min(GRAM, span)
    df = _with_runs(df, [gram]).withColumn("least", F.col(f"run{gram}"))
    reach = 1
    while reach < span - gram + 1:
        step = min(reach, span - gram + 1 - reach)
        df = df.withColumn("least", F.zip_with("least", _later(F.col("least"), step), lambda x, y: F.least(x, y)))
        reach += step
    return df


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _windows(df: DataFrame, span: int) -> DataFrame:
    """One row per window of ``span`` words of ``run1``: its place, its
    fingerprint and the hash of all its words."""
    df = _with_fingerprints(_with_runs(df.where(F.size("run1") >= span), [span]), span)
    whole = F.slice(F.arrays_zip("least", f"run{span}"), F.lit(1), F.size("run1") - span + 1)
    kept = [c for c in df.columns if c != "least" and not c.startswith("run")]
    return df.select(*kept, F.posexplode(whole).alias("place", "window")).select(
        *kept,
        F.lit(span).alias("span"),
        "place",
        F.col("window.least").alias("fingerprint"),
        F.col(f"window.run{span}").alias("whole"),
    )


def _short_items(bench: DataFrame, span: int) -> DataFrame:
    """Items with fewer than ``span`` words, but not none: the hash of all their
    words, and as fingerprint that of their first ``power`` words, the greatest
    power of two that they have."""
    powers = [1 << i for i in range((span - 1).bit_length()) if 1 << i < span]
    bench = _with_runs(bench.withColumn("size", F.size("run1")).where(F.col("size").between(1, span - 1)), powers)
    power, first = F.lit(1), F.get("run1", F.lit(0))
    for p in powers[1:]:
        power = F.when(F.col("size") >= p, p).otherwise(power)
        first = F.when(F.col("size") >= p, F.get(f"run{p}", F.lit(0))).otherwise(first)
    return bench.select(
        "item", "size", power.alias("power"), first.alias("fingerprint"), F.xxhash64("run1").alias("whole")
    )


def _beginnings(short: DataFrame) -> tuple[list[int], Callable[[Column], Column]]:
    """The powers of short items, and a test that all their fingerprints pass
    and few others do.

    The last bits of fingerprints are set in a bitmap of fixed size, so what
    the driver collects does not grow with the items.
    """
    code = F.pmod("fingerprint", F.lit(BITS))
    set_bits = short.select(F.floor(code / 64).alias("place"), (code % 64).cast("int").alias("bit"))
    rows = dict(set_bits.groupBy("place").agg(F.expr("bit_or(shiftleft(1L, bit))")).collect())
    bitmap = F.split(F.lit(",".join(str(rows.get(i, 0)) for i in range(BITS // 64))), ",").cast("array<bigint>")

    def passes(value: Column) -> Column:
        code = F.pmod(value, F.lit(BITS))
        return F.getbit(F.get(bitmap, F.floor(code / 64).cast("int")), (code % 64).cast("int")) == 1

    return sorted(r["power"] for r in short.select("power").distinct().collect()), passes


def _hits(
    documents: DataFrame, items: DataFrame, id_col: str, item_col: str, text_col: str, span: int
) -> tuple[DataFrame, DataFrame]:
    """Where documents repeat items, and which items.

    The first result has ``doc, place, span, items``, a row per place, where
    ``items`` numbers a set of items; the second has the items of each set.  So
    a passage that many items share is found once in a document.
    """
    bench = items.select(F.col(item_col).alias("item"), _hashed(exact_words(F.col(text_col))).alias("run1"))
    loose = items.select(F.lit(0).alias("item"), _hashed(_loose_words(F.col(text_col))).alias("run1"))
    docs = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    # Lower-casing every letter is faster than only A to Z and keeps equal
    # words equal, so this first look finds all documents that may have hits.
    look = docs.select("doc", _hashed(_loose_words(F.col("text"))).alias("run1")).where(F.size("run1") > 0)
    look = _with_fingerprints(look, span)
    long = _with_fingerprints(loose.where(F.size("run1") >= span), span).select(F.explode("least").alias("fingerprint"))
    short = _short_items(loose, span).checkpoint()
    powers, passes = _beginnings(short)
    seen = F.col("least")
    if powers:
        look = _with_runs(look, powers)
        seen = F.concat(seen, F.filter(F.concat(*[f"run{p}" for p in powers]), passes))
    wanted = long.withColumn("long", F.lit(True)).union(short.select("fingerprint", F.lit(False)))
    met = (
        look.select("doc", F.explode(F.array_distinct(seen)).alias("fingerprint"))
        .join(wanted.groupBy("fingerprint").agg(F.max("long").alias("long"), F.min("long").alias("all")), "fingerprint")
        .groupBy("doc")
        .agg(F.max("long").alias("long"), (~F.min("all")).alias("short"))
        .checkpoint()
    )

    again = docs.join(met, "doc").select("doc", "long", "short", _hashed(exact_words(F.col("text"))).alias("run1"))
    windows = _windows(bench, span).select("item", F.col("span").alias("size"), "fingerprint", "whole")
    known = (
        windows.unionByName(_short_items(bench, span).drop("power"))
        .groupBy("size", "fingerprint", "whole")
        .agg(F.array_sort(F.collect_set("item")).alias("members"))
        .withColumn("items", F.xxhash64("members"))
        .checkpoint()
    )
    # A row per distinct window, however many items have it.
    keys = known.select("size", "fingerprint", "whole", "items")
    hits = _windows(again.where("long").drop("long", "short"), span).join(
        keys.where(F.col("size") == span), ["fingerprint", "whole"]
    )
    hits = hits.select("doc", "place", F.col("size").alias("span"), "items")
    if powers:
        _, passes = _beginnings(_short_items(bench, span))
        placed = [
            F.filter(
                F.transform(f"run{p}", lambda run, i: F.struct(i.alias("place"), run.alias("fingerprint"))),
                lambda at: passes(at["fingerprint"]),
            )
            for p in powers
        ]
        places = _with_runs(again.where("short"), powers).select("doc", "run1", F.explode(F.concat(*placed)).alias("at"))
        places = places.select(
            "doc", "at.*", F.slice("run1", F.col("at.place") + 1, F.lit(span - 1)).alias("words")
        )
        found = places.join(keys.where(F.col("size") < span), "fingerprint").where(
            (F.size("words") >= F.col("size")) & (F.xxhash64(F.slice("words", F.lit(1), F.col("size"))) == F.col("whole"))
        )
        hits = hits.union(found.select("doc", "place", "size", "items"))
    return hits, known.select("items", "members").distinct()


def shared_spans(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    span: int = 10,
) -> DataFrame:
    """Places where documents repeat ``span`` consecutive words of an item.

    An item with fewer words, but not none, must occur whole.  Returns
    ``id_col``, ``item_col``, ``place`` (of the first word, from 0) and
    ``span`` (words), a row per document, item and place.  Null and empty texts
    share nothing, and other columns are not read.
    """
    hits, sets = _hits(documents, items, id_col, item_col, text_col, span)
    return hits.join(sets, "items").select("doc", F.explode("members"), "place", "span").toDF(
        id_col, item_col, "place", "span"
    )


def documents_with_hits(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    span: int = 10,
) -> DataFrame:
    """The distinct ids of documents with shared spans (see ``shared_spans``)."""
    hits, _ = _hits(documents, items, id_col, item_col, text_col, span)
    return hits.select(F.col("doc").alias(id_col)).distinct()


def contamination(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    span: int = 10,
) -> DataFrame:
    """How much of each document occurs in benchmark items.

    Returns one row per document: ``id_col``, ``n_words``, ``n_hit`` (words
    inside any shared span), and ``items`` (the sorted ids, as strings, of the
    items with shared spans; empty for a clean document).  See
    ``shared_spans`` for what is shared.  Each row is judged by its own text,
    also if its id is missing or repeated.
    """
    key = F.unhex(F.md5(F.concat_ws("\n", F.col(id_col).cast("string"), F.col(text_col))))
    keyed = documents.select(key.alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    bench = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    found, sets = _hits(keyed, bench, "key", "item", "text", span)
    covered = F.flatten(
        F.transform(F.collect_set(F.struct("place", "span")), lambda s: F.sequence(s.place, s.place + s.span - 1))
    )
    per_doc = found.groupBy(F.col("doc").alias("key")).agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("items")).alias("sets"),
    )
    # Items are listed once for all documents with the same sets of them.
    listed = (
        per_doc.select("sets", F.explode("sets").alias("items"))
        .distinct()
        .join(sets, "items")
        .groupBy("sets")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("members"))).cast("array<string>")).alias("found"))
    )
    counted = keyed.select("key", "id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(per_doc.join(listed, "sets").drop("sets"), "key", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("found", F.array().cast("array<string>")).alias("items"),
    )

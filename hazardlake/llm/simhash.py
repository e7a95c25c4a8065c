"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has one bit per bit of a 64-bit hash: the bit is set
if it is set in over half of the hashes of the document's word shingles.
Similar texts have fingerprints that differ in few bits.

Fingerprints within a radius are found by covering locality-sensitive
hashing.  Every bit position gets a code, a non-zero vector of ``radius + 1``
bits, and every non-zero vector of that length gives a mask: the positions
whose code has an odd product with it.  The codes of any ``radius`` positions
leave some vector orthogonal to all of them, so its mask hides every differing
bit and the two fingerprints collide in that table.  No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazardlake.llm.components import connected_components

BITS = 64
#: Seed of the shingle hash.
SEED = 42


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that two 64-bit values that differ in at most ``radius``
    bits agree on all bits of at least one mask."""
    vectors = range(1, 2 ** (radius + 1))
    codes = [1 + bit % len(vectors) for bit in range(BITS)]
    return [
        sum(1 << bit for bit, code in enumerate(codes) if (code & vector).bit_count() % 2)
        for vector in vectors
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def text_fingerprint(text: bytes | None, words: int = 3) -> int:
    """Fingerprint of a text in UTF-8, as an unsigned integer.

    A to Z count as a to z; words are runs of other than ASCII white space.  A
    text of fewer than ``words`` words has one shingle, the whole sequence;
    null and blank texts have fingerprint zero.
    """
    tokens = text.lower().split() if text else []
    if not tokens:
        return 0
    if len(tokens) <= words:
        shingles: Iterator[bytes] | list[bytes] = [b" ".join(tokens)]
        count = 1
    else:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
        count = len(tokens) - words + 1
    set_bits = np.zeros(BITS, np.int64)
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    # Long texts are counted a block of shingles at a time.
    while block := b"".join(islice(digests, 1 << 16)):
        rows = np.frombuffer(block, np.uint8).reshape(-1, BITS // 8)
        set_bits += np.unpackbits(rows, axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def fingerprint(text: Column, words: int = 3) -> Column:
    """``text_fingerprint`` of a string column, as a signed bigint."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.large_binary())
        return pa.array((_signed(text_fingerprint(t.as_py(), words)) for t in raw), pa.int64())

    return of(text)


def linked_fingerprints(values: DataFrame, radius: int = 2) -> DataFrame:
    """Links that connect every two distinct fingerprints within ``radius``.

    ``values`` has one bigint column without repeats.  Returns ``a`` and
    ``b``: two fingerprints are joined by a path of links if and only if a
    chain of fingerprints, each within ``radius`` of the next, joins them.

    Fingerprints that collide in a covering table are not compared pair by
    pair, since near copies may fill a table's bucket.  Instead each names the
    values near it: those with up to half the radius of the bits that the mask
    hides flipped.  Two that name one value are within the radius, and two
    within an even radius have such a value half-way.  A named value has few
    possible namers, so no group is large, however large its bucket.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    (name,) = values.columns
    values = values.select(F.col(name).alias("value"))
    masks = F.array(*(F.lit(_signed(m)) for m in covering_masks(radius)))
    tables = values.select("value", F.explode(masks).alias("mask"))
    buckets = tables.select("mask", F.col("mask").bitwiseAND(F.col("value")).alias("key"), "value")
    shared = (
        buckets.groupBy("mask", "key")
        .agg(F.min("value").alias("least"), F.max("value").alias("most"))
        .where("least < most")
        .select("mask", "key")
    )
    near = F.array(F.col("value"))
    bits = F.array(*(F.lit(_signed(1 << bit)) for bit in range(BITS)))
    hidden = F.filter(bits, lambda bit: bit.bitwiseAND(F.col("mask")) == 0)
    for _ in range(radius // 2):
        near = F.flatten(
            F.transform(near, lambda v: F.concat(F.array(v), F.transform(hidden, lambda b: v.bitwiseXOR(b))))
        )
    named = (
        buckets.join(shared, ["mask", "key"])
        .select("value", F.explode(F.array_distinct(near)).alias("near"))
        .groupBy("near")
        .agg(F.collect_set("value").alias("namers"))
        .where(F.size("namers") > 1)
    )
    least = F.array_min("namers")
    return (
        named.select(least.alias("a"), F.explode("namers").alias("b")).where("a != b").distinct()
    )


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked within ``radius`` bits.

    Returns one row per document: ``id_col``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id that can be reached over links.  Equal
    fingerprints are linked, so all blank and null texts form one group.
    Other columns are not read, whatever their names; documents without an id
    keep a row but stand for no group of their own.

    Copies collapse to one fingerprint before any search, so the size of a
    group of copies does not matter.
    """
    prints = documents.select(
        F.col(id_col).alias("id"), fingerprint(F.col(text_col), words).alias("fingerprint")
    ).checkpoint()
    values = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id")).checkpoint()
    parts = connected_components(linked_fingerprints(values.select("fingerprint"), radius))
    parts = parts.withColumnRenamed("node", "fingerprint").join(values, "fingerprint")
    merged = parts.select(
        "fingerprint", "component"
    ).join(parts.groupBy("component").agg(F.min("least_id").alias("merged_id")), "component")
    groups = values.join(merged.select("fingerprint", "merged_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("merged_id", "least_id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )

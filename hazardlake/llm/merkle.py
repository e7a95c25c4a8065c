"""Merkle manifest of a dataset: one digest that stands for all rows.

Rows are leaves.  Within each group (a source, say) the leaves stand in order,
every ``fanout`` neighbours are hashed to their parent, and so on up to the
group's root; the group roots, in order, are combined the same way.  With the
digests beside its way up, anyone can check one row against the dataset's root
without the other rows.

A level of the tree is one aggregation: conditional aggregates spread the
children of each parent into ``fanout`` slot columns.  The slots joined give
the parent's digest, and the slots without a child's own are its siblings.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The rows of a partition, in ``monotonically_increasing_id``.
_PLACE_BITS = 33


def digest(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of texts put together; nulls count as empty."""
    return F.sha2(F.concat_ws("", *texts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the
    value, or ``-`` for null, so that no two rows share an encoding."""
    texts = [value.cast("string") for value in values]
    return digest(
        *[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    )


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a way up, from the leaf's own to the root's."""
    return digest(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Number the nodes of each ``group`` from 0 by ``key``, then by digest,
    as ``position``, and count them as ``size``.

    A global sort deals the nodes over all tasks, so that a group of any size
    is split.  The numbers follow from each node's place in its partition and
    the group's nodes in earlier partitions.
    """
    place = F.monotonically_increasing_id()
    # Sorting reads its input twice, so rows are digested and written before it.
    ordered = nodes.checkpoint().orderBy("group", "key", "node").checkpoint()
    placed = ordered.select(
        "*",
        F.shiftright(place, _PLACE_BITS).alias("part"),
        place.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)).alias("place"),
    )
    # At most one row for each partition and one more for each group.
    parts = placed.groupBy("group", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    group = Window.partitionBy("group")
    until = F.sum("rows").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select(
        F.struct("group", "part", (F.coalesce(until, F.lit(0)) - F.col("first")).alias("add")).alias("offset"),
        F.sum("rows").over(group).alias("size"),
    )
    same = F.col("group").eqNullSafe(F.col("offset.group")) & (F.col("part") == F.col("offset.part"))
    return placed.join(offsets, same).select(
        *nodes.columns, (F.col("place") + F.col("offset.add")).alias("position"), "size"
    )


def _grow(nodes: DataFrame, slots: list[str]) -> list[DataFrame]:
    """The levels above numbered nodes, each with its children's digests in
    ``slots``, until every group has come down to one node."""
    fanout = len(slots)
    slot = F.col("position") % fanout
    levels = [nodes]
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        spread = [F.max(F.when(slot == i, F.col("node"))).alias(name) for i, name in enumerate(slots)]
        parents = (
            levels[-1]
            .where("size > 1")
            .groupBy("group", F.floor(F.col("position") / fanout).alias("position"))
            .agg(F.ceil(F.max("size") / fanout).alias("size"), *spread)
        )
        levels.append(parents.withColumn("node", digest(*map(F.col, slots))).checkpoint())
        largest = math.ceil(largest / fanout)
    return levels


def _ways_up(levels: list[DataFrame], slots: list[str], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with the ``path`` of each node.

    ``tops`` has what follows above each group's last node.  From there down,
    every node puts its own siblings before its parent's path.
    """
    own = F.col("position") % len(slots)
    left = F.concat_ws("", *[F.when(own > i, F.col(f"above.{name}")) for i, name in enumerate(slots)])
    right = F.concat_ws("", *[F.when(own < i, F.col(f"above.{name}")) for i, name in enumerate(slots)])
    siblings = F.array(F.struct(left.alias("left"), right.alias("right")))
    same_group = F.col("group").eqNullSafe(F.col("above.group"))
    same_parent = F.floor(F.col("position") / len(slots)) == F.col("above.position")
    tops = tops.select(F.struct("*").alias("above"))
    found = None
    for level in reversed(levels):
        kept = [*level.columns, "above.subroot", "above.root"]
        last = level.where("size = 1").join(tops, same_group).select(*kept, "above.path")
        if found is None:
            found = last
            continue
        above = found.select(F.struct("group", "position", *slots, "subroot", "root", "path").alias("above"))
        others = level.where("size > 1").join(above, same_group & same_parent)
        found = last.unionByName(others.select(*kept, F.concat(siblings, "above.path").alias("path")))
    return found


def merkle_manifest(
    rows: DataFrame,
    leaf: str = "leaf",
    group: str = "source",
    key: str = "doc_id",
    fanout: int = 3,
) -> DataFrame:
    """Put rows with the digest ``leaf`` into one tree and show each its place.

    Leaves stand by ``key`` within their ``group``, and group roots by group,
    nulls first; rows with the same key stand by digest.  The last parent of a
    level may have fewer children, even one.  A group of one leaf is its own
    root.

    Returns the columns of ``rows`` and ``subroot`` (root of the group),
    ``root`` and ``path``: from the leaf up, the digests ``left`` and ``right``
    of each node on the way, put together.  Columns of these names in ``rows``
    are replaced.  Digests must not be null.  An empty table gives no rows.
    """
    slots = [f"slot{i}" for i in range(fanout)]
    nodes = rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct("*").alias("row")
    )
    levels = _grow(_numbered(nodes), slots)
    subroots = reduce(
        DataFrame.unionByName, [level.where("size = 1").select("group", "node") for level in levels]
    ).select(F.lit(0).alias("group"), F.col("group").alias("key"), "node")
    upper = _grow(_numbered(subroots), slots)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    end = upper[-1].select("group", F.lit("").alias("subroot"), F.col("node").alias("root"), no_path.alias("path"))
    tops = _ways_up(upper, slots, end).select(F.col("key").alias("group"), F.col("node").alias("subroot"), "root", "path")
    found = _ways_up(levels, slots, tops.checkpoint())
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name not in ("subroot", "root", "path")]
    return found.select(*kept, "subroot", "root", "path")

"""Merkle manifests against a plain construction of the same tree."""

import hashlib

from pyspark.sql import functions as F

from hazardlake.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encode(value):
    if value is None:
        return "-"
    return f"{len(str(value).encode())}:{value}"


def tree(nodes, fanout):
    """Root of a list of digests, and for each the siblings on its way up."""
    paths = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = nodes[place // fanout * fanout :][:fanout]
            path.append(("".join(run[: place % fanout]), "".join(run[place % fanout + 1 :])))
        nodes = [sha(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        places = [place // fanout for place in places]
    return nodes[0], paths


def manifest(rows, fanout=3):
    """Leaf, subroot, root and path of (doc_id, source, text) rows."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found, tops = {}, []
    for name in names:
        members = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, sha(*map(encode, r))))
        leaves = [sha(*map(encode, r)) for r in members]
        subroot, paths = tree(leaves, fanout)
        tops.append(subroot)
        for leaf, path in zip(leaves, paths):
            found.setdefault(leaf, []).append([subroot, path, name])
    root, paths = tree(tops, fanout)
    above = dict(zip(names, paths))
    return sorted((leaf, sub, root, path + above[name]) for leaf, all_ in found.items() for sub, path, name in all_)


def build(spark, rows, fanout=3):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("*", merkle.row_digest(*map(F.col, ["doc_id", "source", "text"])).alias("leaf"))
    # Names that the result or the inner tables use must do no harm.
    leaves = leaves.select("*", *[F.lit(7).alias(c) for c in ("root", "path", "group", "node", "position", "slot0", "size")])
    return merkle.merkle_manifest(leaves, fanout=fanout)


def test_manifest_equals_plain_tree(spark):
    rows = [(i * 37 % 1000, "big", f"text {i}") for i in range(100)]
    rows += [(i, f"s{i % 4}", "é\n" * i) for i in range(2000, 2023)]
    rows += [(5000, "lone", None), (5001, None, ""), (5002, None, "x"), (None, "s1", "no id"), (1, "é", "b"), (1, "é", "a")]
    rows += [(7, "twice", "same"), (7, "twice", "same")]
    for fanout in (3, 2):
        got = build(spark, rows, fanout)
        assert got.where(merkle.fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
        found = sorted((r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got.collect())
        assert found == manifest(rows, fanout)


def test_path_digest_and_changed_row(spark):
    rows = [(i, "a", f"line\n{i}") for i in range(5)]
    got = build(spark, rows).select(
        "doc_id",
        "path",
        "root",
        merkle.path_digest(F.col("path")).alias("proof"),
        merkle.fold(merkle.row_digest(F.col("doc_id"), F.col("doc_id"), F.lit("changed")), F.col("path")).alias("other"),
    )
    for r in got.collect():
        assert r.proof == sha(*[left + right for left, right in r.path])
        assert r.other != r.root


def test_single_row_and_empty_table(spark):
    row = build(spark, [(1, None, None)]).first()
    assert row.leaf == row.subroot == row.root == sha("1:1", "-", "-") and row.path == []
    assert build(spark, []).count() == 0

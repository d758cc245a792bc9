"""The Merkle manifest against one that plain Python builds level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldobs.llm import manifest


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and for each leaf its siblings with their sides."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, a in zip(ways, at):
            way.append((nodes[a ^ 1], a & 1) if a ^ 1 < len(nodes) else None)
        nodes = [joined(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at = [a >> 1 for a in at]
    return nodes[0], ways


def expected(rows):
    """By row: leaf, subroot, root and digest of its siblings."""
    families = {}
    for row in sorted(rows, key=lambda r: r[0]):
        families.setdefault(row[1], []).append(row)
    names = sorted(families, key=lambda f: (f is not None, (f or "").encode()))
    trees = {f: tree([leaf(r) for r in families[f]]) for f in names}
    root, above = tree([trees[f][0] for f in names])
    return {row: (leaf(row), trees[f][0], root, joined(*[s[0] for s in way + up if s]))
            for f, up in zip(names, above) for row, way in zip(families[f], trees[f][1])}


def built(spark, rows, claimed=None):
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, lang string, text string, place long, node long")
    return manifest.manifest(docs.repartition(3), ["doc_id", "lang", "text"], "lang", claimed)


def test_equals_plain_trees(spark):
    rows = [(i * 7 - 300, "en", f"text {i}") for i in range(9000)]  # more than two arrays of slots
    rows += [(i ** 5, "fr", "même") for i in range(-40, 41)] + [(5, "de", ""), (6, None, None), (7, "", "x"), (8, None, "y")]
    want = {w[0]: w for w in expected(rows).values()}
    got = built(spark, rows).collect()
    assert len(got) == len(rows) and all(r.verified and r.folded_root == r.root for r in got)
    assert {r.leaf: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == want


def test_altered_rows_do_not_verify(spark):
    rows = [(i, "en", "a") for i in range(10)]
    claimed = manifest.leaf("doc_id", "lang", F.when(F.col("doc_id") == 3, "b").otherwise(F.col("text")))
    assert {r.doc_id for r in built(spark, rows, claimed).collect() if not r.verified} == {3}


def test_repeated_rows_count_once(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (2, "en", "b"), (2, "en", "c"), (None, "en", "d")]
    got = built(spark, rows).collect()
    stands = min([(2, "en", "b"), (2, "en", "c")], key=leaf)
    want = expected([rows[0], stands])
    assert {r.root for r in got} == {next(iter(want.values()))[2], None}
    assert sorted((r.leaf, r.verified) for r in got) == sorted((leaf(r), r in want) for r in rows)


@pytest.mark.parametrize("rows", [[], [(4, "en", "only")]])
def test_small_tables(spark, rows):
    got = built(spark, rows).collect()
    assert [(r.leaf, r.subroot, r.root) for r in got] == [(leaf(r),) * 3 for r in rows]

"""A Merkle manifest of a set of documents: one hash for all of them, and a proof for each.

The documents of a language are the leaves of a tree in ascending order of their ids, and the roots of the
languages are the leaves of a last tree. The leaves are never sorted. Their ids are kept as a compressed
bitmap, words of 64 ids each without the empty ones, and directories count the ids before each word. A
document finds its place from that count and the lower bits of its own word. Nodes with neighbouring places
then meet in arrays of ``SLOTS``, each of which reduces many levels of the tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StringType

from fieldobs.operators.ids import with_sequence_ids
from fieldobs.session import new_output_path
from fieldobs.sources.tables import read_table

#: Nodes that one task reduces to a single one, a power of two.
LEVELS = 12
SLOTS = 1 << LEVELS
#: Words of the bitmap, or nodes of a directory, that make one node of the next directory: 2 to this power.
FAN_BITS = 10
_NODES = "family string, place long, node string"
_PATHS = "family string, place long, siblings string, sides string, subroot string, root string"


def leaf(*columns: Column | str) -> Column:
    """The hash of a row: for each column ``-`` if it is null, else its size in bytes, ``:`` and its text."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def written(frame: DataFrame, name: str) -> DataFrame:
    path = new_output_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def bitmap(ids: DataFrame) -> DataFrame:
    """``family``, ``word`` and ``bits``: which of the 64 ids from ``64 * word`` on each family has."""
    return ids.groupBy("family", F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(id & 63 AS INT))")).alias("bits"))


def ranked_words(words: DataFrame) -> DataFrame:
    """The bitmap's words with ``before``, how many of the family's ids stand in earlier words, and ``total``.

    Counts are summed within nodes of a directory, then the nodes within those of the next, and so on, so no
    task sees more than a thousand counts of a family at once.
    """
    low, high = words.agg(F.min("word"), F.max("word")).first()
    shift, levels = 0, [words.select("family", F.col("word").alias("key"), F.bit_count("bits").cast("long").alias("n"))]
    while low is not None and (high >> shift) - (low >> shift) >> FAN_BITS:
        shift += FAN_BITS
        levels.append(written(levels[-1].groupBy("family", F.shiftright("key", FAN_BITS).alias("key")).agg(
            F.sum("n").alias("n")), "manifest-directory"))

    def earlier(*group: str) -> Column:
        before = Window.partitionBy(*group).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(before), F.lit(0))

    starts = levels.pop().select("family", "key", earlier("family").alias("before"),
                                 F.sum("n").over(Window.partitionBy("family")).alias("total"))
    for level in reversed(levels):
        inner = level.withColumn("parent", F.shiftright("key", FAN_BITS)).select(
            "family", "parent", "key", earlier("family", "parent").alias("inner"))
        starts = inner.join(starts.withColumnRenamed("key", "parent"), ["family", "parent"]).select(
            "family", "key", (F.col("before") + F.col("inner")).alias("before"), "total")
    return words.join(starts.withColumnRenamed("key", "word"), ["family", "word"])


def with_places(rows: DataFrame, words: DataFrame) -> DataFrame:
    """Rows with their ``place`` among the ids of their family, from 0, and the family's ``total``."""
    lower = F.expr("bit_count(bits & ~shiftleft(-1L, CAST(id & 63 AS INT)))")
    return rows.withColumn("word", F.shiftright("id", 6)).join(words, ["family", "word"]).withColumn(
        "place", F.col("before") + lower).drop("word", "bits", "before")


def parent_of(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def levels_of(nodes: list[str], total: int) -> Iterator[list[str]]:
    """The levels above the nodes of one array, up to its top. An array that has the family to itself ends
    at a single node; others all rise by the same number of levels."""
    for _ in range(LEVELS if total > SLOTS else max(total - 1, 0).bit_length()):
        yield nodes
        nodes = [parent_of(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    yield nodes


def slots(table: pa.Table) -> list[str]:
    """The nodes of an array by place. Of several rows for one slot, the smallest hash stands."""
    by_place: dict[int, str] = {}
    for place, node in zip(table["place"].to_pylist(), table["node"].to_pylist()):
        by_place[place] = min(node, by_place.get(place, node))
    return [node for _, node in sorted(by_place.items())]


def reduce_once(nodes: DataFrame) -> DataFrame:
    """One node for each array of up to ``SLOTS`` nodes, with the ``total`` of the new nodes."""
    def top(table: pa.Table) -> pa.Table:
        total = table["total"][0].as_py()
        *_, (node,) = levels_of(slots(table), total)
        return pa.table({"family": table["family"][:1], "place": pa.array([table["place"][0].as_py() >> LEVELS]),
                         "node": [node], "total": pa.array([-(-total // SLOTS)], pa.int64())})

    return nodes.select("family", "place", "node", "total").groupBy(
        "family", F.shiftright("place", LEVELS)).applyInArrow(top, _NODES + ", total long")


def build(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, then those that their arrays reduce to, and so on until each family has only one."""
    tiers = [nodes]
    while not tiers[-1].where("total > 1").isEmpty():
        tiers.append(written(reduce_once(tiers[-1]), "manifest-nodes"))
    return tiers


def fold(node: str, siblings: str, sides: str) -> str:
    """The root that a leaf and the siblings on its way up lead to. ``sides`` tells where each one stands."""
    at = 0
    for side in sides:
        other = siblings[at:at + 64] if side != "-" else ""
        at += len(other)
        node = parent_of(other, node) if side == "L" else parent_of(node, other)
    return node


def descend(nodes: DataFrame, paths: DataFrame, schema: str = _PATHS, keep: list[str] = ()) -> DataFrame:
    """The path from each of the nodes to the root, given those from the nodes that they reduce to."""
    def spread(table: pa.Table, above: pa.Table) -> pa.Table:
        on, places = above.to_pylist()[0], table["place"].to_pylist()
        levels = list(levels_of(slots(table), table["total"][0].as_py()))[:-1]
        ways = {}
        for place in set(places):
            at, siblings, sides = place % SLOTS, [], []
            for level in levels:
                other = level[at ^ 1] if at ^ 1 < len(level) else ""
                siblings.append(other)
                sides.append("-" if not other else "L" if at & 1 else "R")
                at >>= 1
            ways[place] = "".join(siblings) + on["siblings"], "".join(sides) + on["sides"]
        return pa.table({
            **{c: table[c] for c in ("family", "place", *keep)},
            "siblings": [ways[p][0] for p in places], "sides": [ways[p][1] for p in places],
            "subroot": pa.array([on["subroot"]] * len(places), pa.string()), "root": [on["root"]] * len(places)})

    return nodes.groupBy("family", F.shiftright("place", LEVELS)).cogroup(
        paths.groupBy("family", "place")).applyInArrow(spread, schema)


def family_paths(tops: DataFrame) -> DataFrame:
    """The paths from the root of each family's tree to the root of all, in the order of the families."""
    numbered = written(with_sequence_ids(tops.select(F.col("family").alias("name"), "node"), ["name"], -1, "place"),
                       "manifest-families")
    tiers = build(numbered.select(F.lit("").alias("family"), "place", "node", F.lit(numbered.count()).alias("total")))
    none = F.lit("")
    paths = tiers.pop().select("family", "place", none.alias("siblings"), none.alias("sides"),
                               F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(tiers):
        paths = descend(nodes, paths)
    return paths.drop("family", "subroot").join(numbered, "place").select(
        F.col("name").alias("family"), F.lit(0).cast("long").alias("place"), "siblings", "sides",
        F.col("node").alias("subroot"), "root")


def proofs(leaves: DataFrame) -> DataFrame:
    """The path of every leaf, with its ``id``, ``node`` and ``claimed`` leaf."""
    tiers = build(leaves)
    paths = family_paths(tiers[-1].select("family", "node").distinct())
    for nodes in reversed(tiers[1:-1]):
        paths = descend(nodes, paths)
    if len(tiers) > 1:
        return descend(leaves, paths, _PATHS + ", id long, node string, claimed string", ["id", "node", "claimed"])
    return leaves.join(paths.drop("place"), "family")


@F.arrow_udf(StringType())
def folded(claimed: pa.Array, siblings: pa.Array, sides: pa.Array) -> pa.Array:
    return pa.array(map(fold, claimed.to_pylist(), siblings.to_pylist(), sides.to_pylist()), pa.string())


def manifest(docs: DataFrame, columns: list[Column | str], family: str, claimed: Column | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    A row's leaf is the hash of its ``columns``. The values of ``family`` (null first, then by their bytes)
    divide the rows into trees with a subroot each. ``claimed`` is the leaf that is put to the proof, by default the row's
    own; it is verified if it leads to the root. ``proof_sha256`` is the hash of all siblings on the way.

    The manifest is of a set: repeated rows count once. If different rows share an id and a family, the
    smallest leaf stands for them, and the others are not verified. Rows without an id have no place: they
    have only a leaf and are not verified. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"),
                       F.coalesce(F.concat(F.lit("="), F.col(family).cast("string")), F.lit("")).alias("family"),
                       leaf(*columns).alias("node"),
                       (leaf(*columns) if claimed is None else claimed).alias("claimed"))
    known = rows.where("id IS NOT NULL")
    words = written(bitmap(known), "manifest-bitmap")
    leaves = written(with_places(known, ranked_words(words)), "manifest-leaves")
    found = proofs(leaves).select(
        F.col("id").alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root",
        F.sha2("siblings", 256).alias("proof_sha256"), folded("claimed", "siblings", "sides").alias("folded_root"))
    lost = rows.where("id IS NULL").select(F.col("id").alias("doc_id"), F.col("node").alias("leaf"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root")).unionByName(
        lost.withColumn("verified", F.lit(False)), allowMissingColumns=True)


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether it exposes a wrong length in a seventh of them."""
    def row(n_chars: Column) -> list[Column | str]:
        return ["doc_id", "source", "lang", n_chars, "text"]

    length = F.col("n_chars")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    return manifest(read_table(spark, data_dir, "documents"), row(length), "lang",
                    leaf(*row(F.when(altered, length + 1).otherwise(length))))

"""The documents that fit given items best, by the terms they share.

A first pass reduces every document to the terms that occur in the items, with their counts. These vectors
are then searched slice by slice. In a slice, documents stand in the order of a trie: terms by falling
frequency, so that documents with the same common terms share a path. Each node knows the largest count of
every term and the smallest length factor below it, and so how high any of its documents can score. For
each item, a search goes down the best nodes first and leaves out those that can't reach its ten best.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fieldobs.session import new_output_path
from fieldobs.sources.tables import read_table

#: Results for each item.
TOP = 10
#: How much a document's length counts, in per cent.
LENGTH_WEIGHT = 75
#: Characters of items that are searched for at once; bounds what a task and the driver hold.
BLOCK_CHARS = 1 << 20
#: Counts (documents by terms) in a slice, and documents at most in a node without children.
SLICE_COUNTS, LEAF_DOCUMENTS = 4 << 20, 32
#: Bytes of a text whose terms are taken at once.
PIECE_BYTES = 4 << 20
#: Terms are made of digits, letters and all characters outside ASCII; only A to Z have a lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    data, at = (text or "").encode().translate(_TERM_BYTES), 0
    while at < len(data):
        end = len(data) if len(data) - at <= PIECE_BYTES else data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def item_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in groups of bounded size (or one longer item)."""
    block, size = [], 0
    for item in items.select("item_id", "text").toLocalIterator():
        if block and size + len(item.text or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text or "")
    if block:
        yield block


def restricted_vectors(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` terms, and the ``terms`` that have places, with their ``counts``."""
    known = docs.sparkSession.sparkContext.broadcast(places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = known.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                n, counts = 0, Counter()
                for part in terms(text.as_py()):
                    n += len(part)
                    counts.update(map(place, part))
                counts.pop(None, None)
                sizes.append(n)
                found.append(counts)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                "terms": pa.array([list(c) for c in found], pa.list_(pa.int32())),
                "counts": pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<long>")


@dataclass
class Weights:
    """What the corpus says about terms and lengths."""

    documents: int  # with at least one term
    terms: int  # of all documents
    weight: np.ndarray  # of each term, by place
    order: np.ndarray  # places by falling frequency

    def length_factors(self, sizes: list[int]) -> np.ndarray:
        return np.array([100 - LENGTH_WEIGHT + LENGTH_WEIGHT * n * self.documents // self.terms for n in sizes],
                        dtype=np.int64)

    def scores(self, wanted: np.ndarray, repeats: np.ndarray, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """The score of each row of counts of the wanted terms."""
        parts = 1_000_000_000 * counts // np.maximum(1000 * counts + 8 * factors[:, None], 1)
        return (parts * (self.weight[wanted] * repeats)).sum(axis=1)


def weights(vectors: DataFrame, n_places: int) -> Weights:
    n, total = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    holders = np.zeros(n_places, dtype=np.int64)
    for place, count in vectors.select(F.explode("terms").alias("place")).groupBy("place").count().collect():
        holders[place] = count
    weight = [math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in holders]
    return Weights(n, total or 0, np.array(weight, dtype=np.int64), np.argsort(-holders, kind="stable"))


@dataclass
class Node:
    """The documents ``first`` to ``end`` of a slice, and what they have at most."""

    first: int
    end: int
    children: list[int] = field(default_factory=list)


class Trie:
    """Documents of a slice in the order of their paths."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray, counts: np.ndarray, order: np.ndarray):
        paths = np.packbits(counts[:, order] > 0, axis=1)
        rows = np.lexsort(paths.T[::-1])
        self.ids, self.factors, self.counts, paths = ids[rows], factors[rows], counts[rows], paths[rows]
        self.nodes = [Node(0, len(rows))]
        for node in self.nodes:  # grows on the way
            if node.end - node.first > LEAF_DOCUMENTS:
                cut = self._fork(paths, node)
                for a, b in ((node.first, cut), (cut, node.end)) if cut else ():
                    node.children.append(len(self.nodes))
                    self.nodes.append(Node(a, b))
        self.most = np.stack([self.counts[x.first:x.end].max(axis=0) for x in self.nodes])
        self.least = np.array([self.factors[x.first:x.end].min() for x in self.nodes])

    @staticmethod
    def _fork(paths: np.ndarray, node: Node) -> int:
        """The first document that leaves the path which the node's documents share; 0 if none does."""
        apart = np.flatnonzero(paths[node.first] != paths[node.end - 1])
        if not len(apart):
            return 0
        byte = paths[node.first:node.end, apart[0]]
        bit = 1 << int(byte[0] ^ byte[-1]).bit_length() - 1
        return node.first + int(np.argmax(byte & bit > 0))

    def search(self, item: Item, weights: Weights) -> None:
        """Put the slice's documents among the item's best, if they belong there."""
        bounds = weights.scores(item.wanted, item.repeats, self.most[:, item.wanted], self.least).tolist()
        ahead = [0]
        while ahead:
            at = ahead.pop()
            node = self.nodes[at]
            if bounds[at] < item.limit():
                continue
            if node.children:
                ahead += sorted(node.children, key=bounds.__getitem__)
                continue
            rows = slice(node.first, node.end)
            item.offer(self.ids[rows], weights.scores(
                item.wanted, item.repeats, self.counts[rows][:, item.wanted], self.factors[rows]))


class Item:
    """An item's terms, and the best documents so far as a heap of scores and negative ids."""

    def __init__(self, places: Counter):
        self.wanted = np.array(list(places), dtype=np.int64)
        self.repeats = np.array(list(places.values()), dtype=np.int64)
        self.best: list[tuple[int, int]] = []

    def limit(self) -> int:
        return self.best[0][0] if len(self.best) == TOP else 1

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.limit())
        for score, doc in zip(scores[good].tolist(), ids[good].tolist()):
            if len(self.best) < TOP:
                heapq.heappush(self.best, (score, -doc))
            else:
                heapq.heappushpop(self.best, (score, -doc))


def search_all(vectors: DataFrame, items: list[Counter], found: Weights) -> DataFrame:
    """The best documents of each item (by its number), of those that one task sees."""
    shared = vectors.sparkSession.sparkContext.broadcast((items, found))
    n_places = len(found.weight)
    rows_at_once = max(1, SLICE_COUNTS // max(1, n_places))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        asked = [Item(places) for places in wanted]
        for batch in batches:
            for start in range(0, len(batch), rows_at_once):
                part = batch.slice(start, rows_at_once)
                lists = part.column("terms")
                counts = np.zeros((len(part), n_places), dtype=np.int64)
                owner = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                counts[owner, lists.flatten().to_numpy()] = part.column("counts").flatten().to_numpy()
                trie = Trie(part.column("doc_id").to_numpy(), weights.length_factors(part.column("n").to_pylist()),
                            counts, weights.order)
                for item in asked:
                    trie.search(item, weights)
        rows = [(i, -doc, score) for i, item in enumerate(asked) for score, doc in item.best]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3,
                              names=["item", "doc_id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ten best documents.

    Only documents with a score above 0 count; equal scores rank by ascending ``doc_id``. Null texts have no
    terms. Repeated items and documents are ranked one by one. Documents without an id are left out.
    """
    spark, out = docs.sparkSession, new_output_path(docs.sparkSession, "ranked")
    docs = docs.where("doc_id IS NOT NULL")
    result = "item_id long, rank int, doc_id long, score long"
    spark.createDataFrame([], result).write.parquet(out)
    for block in item_blocks(items):
        said = [Counter(t for part in terms(item.text) for t in part) for item in block]
        places = {t: i for i, t in enumerate(dict.fromkeys(t for counts in said for t in counts))}
        path = new_output_path(spark, "term-vectors")
        restricted_vectors(docs, places).write.parquet(path)
        vectors = spark.read.parquet(path)
        asked = [Counter({places[t]: n for t, n in counts.items()}) for counts in said]
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ids = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(block)], "item long, item_id long")
        (search_all(vectors, asked, weights(vectors, len(places)))
         .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
         .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(out))
    return spark.read.schema(result).parquet(out)


def rank_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each item of the benchmark best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

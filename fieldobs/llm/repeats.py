"""Removal of passages that an earlier document has too.

Think of a tree of all suffixes of all texts, with words for letters: a node 13 words deep that suffixes
of several documents pass through is a repeated passage, and longer repeats are chains of such nodes. The
tree is never built whole. Suffixes are divided by their first words, as many as it takes to tell them
apart (common short words don't get a part of their own), and each part is searched by itself in a task's
memory. A node is known by a hash of its path, and only one document of each stretch of the corpus sends
its suffixes for a node, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.llm.textarrays import Words, mixed, slices
from fieldobs.session import shuffle_partitions
from fieldobs.sources.tables import read_table

DEPTH_WORDS = 13
#: A prefix has as many words as it takes to reach so many bytes.
PREFIX_BYTES = 24
#: Bytes of text whose suffixes make one part, about 20 bytes of memory for each six of text.
PART_BYTES = 64 << 20
#: Slices of text (2 MB each) in a stretch.
STRETCH = 4
_PASSAGES = "part int, hashes binary, docs binary, places binary"


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """Byte by byte, all lowest bytes first: differences of sorted values then compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width].tobytes()


def _values(planes: bytes, width: int = 8) -> np.ndarray:
    rows = np.frombuffer(planes, np.uint8).reshape(width, -1)
    out = np.zeros((rows.shape[1], 8), np.uint8)
    out[:, :width] = rows.T
    return out.view("<u8").ravel()


def _steps(values: np.ndarray) -> bytes:
    return _planes(np.diff(values.astype(np.uint64), prepend=np.uint64(0)))


def _sums(planes: bytes) -> np.ndarray:
    return np.cumsum(_values(planes), dtype=np.uint64).view(np.int64)


def suffixes(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Path hash, prefix hash and first word of each suffix of at least ``depth`` words."""
    hashes = words.hashes()
    paths, at = words.grams(hashes, depth)
    prefix, size = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=np.int64)
    for i in range(depth):
        going = size < PREFIX_BYTES
        prefix = np.where(going, mixed(prefix + hashes[at + i]), prefix) if going.any() else prefix
        size += words.end[at + i] - words.start[at + i]
    return paths, prefix, at


def _later(paths: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by path and document; which suffixes in it belong to a document after the path's first."""
    order = np.lexsort((docs, paths))
    paths, docs = paths[order], docs[order]
    new = np.ones(len(paths), dtype=bool)
    new[1:] = paths[1:] != paths[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(paths)), 0))
    return order, docs != docs[first]


def repeated_places(docs: DataFrame, depth: int = DEPTH_WORDS) -> DataFrame:
    """``doc_id`` and ``places``: the words (packed numbers, from 0) where ``depth`` words begin that
    also stand in a document with a smaller ``doc_id``."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(shuffle_partitions(spark), -(-size // PART_BYTES))

    def rows(part: np.ndarray, paths, doc, place) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((place, doc, part))
        part, doc, place = part[order], doc[order], place[order]
        cuts = np.flatnonzero(np.diff(part)) + 1
        bounds = list(zip([0, *cuts], [*cuts, len(part)])) if len(part) else []
        yield pa.record_batch({
            "part": pa.array([part[a] for a, _ in bounds], pa.int32()),
            "hashes": pa.array([None if paths is None else _planes(paths[order[a:b]], 7)
                                for a, b in bounds], pa.binary()),
            "docs": pa.array([_steps(doc[a:b]) for a, b in bounds], pa.binary()),
            "places": pa.array([_steps(place[a:b]) for a, b in bounds], pa.binary())})

    def home(doc: np.ndarray) -> np.ndarray:
        return (mixed(doc.view(np.uint64)) % np.uint64(parts)).astype(np.int32)

    def stretch(found: list[tuple]) -> Iterator[pa.RecordBatch]:
        paths, prefix, doc, place = (np.concatenate(x) for x in zip(*found))
        order, later = _later(paths, doc)
        old, new = order[later], order[~later]
        yield from rows(home(doc[old]), None, doc[old], place[old])
        yield from rows((prefix[new] % np.uint64(parts)).astype(np.int32), paths[new], doc[new], place[new])

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                paths, prefix, at = suffixes(words, depth)
                text = words.text[at]
                found.append((paths, prefix, part.column("doc_id").to_numpy()[text],
                              at - words.first[text]))
                if len(found) == STRETCH:
                    yield from stretch(found)
                    found = []
        if found:
            yield from stretch(found)

    def search(part: pa.Table) -> pa.Table:
        sent = part.filter(part["hashes"].is_valid())
        out = [part.filter(part["hashes"].is_null())]
        if len(sent):
            paths = np.concatenate([_values(x, 7) for x in sent["hashes"].to_pylist()])
            doc, place = (np.concatenate([_sums(x) for x in sent[c].to_pylist()])
                          for c in ("docs", "places"))
            order, later = _later(paths, doc)
            old = order[later]
            out += [pa.Table.from_batches([b]) for b in rows(home(doc[old]), None, doc[old], place[old])]
        return pa.concat_tables([t.cast(out[0].schema) for t in out])

    def gather(part: pa.Table) -> pa.Table:
        doc, place = (np.concatenate([_sums(x) for x in part[c].to_pylist()]) for c in ("docs", "places"))
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        cuts = np.flatnonzero(np.diff(doc)) + 1
        return pa.table({"doc_id": pa.array(doc[np.append(0, cuts)], pa.int64()),
                         "places": pa.array([_steps(x) for x in np.split(place, cuts)], pa.binary())})

    return (docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(divide, _PASSAGES).groupBy("part").applyInArrow(search, _PASSAGES)
            .groupBy("part").applyInArrow(gather, "doc_id long, places binary"))


def remove_repeats(docs: DataFrame, depth: int = DEPTH_WORDS) -> DataFrame:
    """``doc_id``, the ``text`` that is left (words joined by one space), ``n_words`` and ``n_removed``.

    A word goes if it belongs to ``depth`` consecutive words that also stand in a document with a smaller
    ``doc_id``; copies all count against the texts as they came. Words are what ASCII white space divides.
    A null text has no words. Documents without an id keep all words. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, sizes, removed = [], [], []
                for text, places in zip(part.column("text").to_pylist(), part.column("places").to_pylist()):
                    words = (text or "").encode().split()
                    sizes.append(len(words))
                    if places is not None:
                        starts = _sums(places)
                        edges = (np.bincount(starts, minlength=len(words) + 1)
                                 - np.bincount(starts + depth, minlength=len(words) + 1))
                        words = list(compress(words, np.cumsum(edges)[:-1] == 0))
                    removed.append(sizes[-1] - len(words))
                    texts.append(b" ".join(words).decode())
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "text": pa.array(texts, pa.string()),
                    "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        repeated_places(docs, depth), "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are repeats, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

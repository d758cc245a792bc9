"""Packing tokenized documents into as few sequences of a fixed length as possible.

Only the number of pieces of each length matters to a packing, and there are at most as many lengths
as a sequence has tokens. So the plan is made from this small table, whatever the corpus's size, and
each piece then finds its place by its length and its rank among pieces of that length.

The plan is best-two-fit: fill a sequence with the longest pieces that still fit; then replace its
shortest piece by two others that fill the widened gap more tightly. The same filling is used again
for as long as there are pieces for it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldobs.llm.textarrays import slices
from fieldobs.llm.tokenizing import encoder, tokenizer_path
from fieldobs.session import new_output_path
from fieldobs.sources.tables import read_table

SEQUENCE_TOKENS = 4096


def write_pieces(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1,
                 capacity: int = SEQUENCE_TOKENS, joined_by_space: bool = False) -> None:
    """Encode every whole ``text`` (null: empty) with ``end_id`` after it, cut documents longer than
    ``capacity`` into pieces, and write one row for each piece to ``path``.

    ``task`` and ``nth`` number the pieces of one length that one task has written.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, joined_by_space).encode, np.uint32(end_id).tobytes()
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                rows = []
                texts = [x or "" for x in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(texts)):
                    ids = memoryview(ids + end)
                    for k, at in enumerate(range(0, len(ids) // 4, capacity)):
                        piece = ids[4 * at:4 * (at + capacity)]
                        n = len(piece) // 4
                        rows.append((doc_id, k, at, n, zlib.crc32(piece), seen[n]))
                        seen[n] += 1
                names = ("doc_id", "piece", "start", "length", "ids_crc32", "nth")
                kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 4)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
                    + [pa.array([task] * len(rows), pa.int32())], names=[*names, "task"])

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, nth long, task int"
    ).write.parquet(path)


def plan_fillings(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fillings as (how many sequences, lengths of the pieces in each), which use up ``counts``.

    Each filling is used until pieces of one of its lengths run short, so there are at most a few
    times as many fillings as lengths.
    """
    left, lengths = dict(counts), sorted(counts)
    there = np.zeros(capacity + 1, dtype=bool)
    there[lengths] = True
    fillings = []
    while lengths:
        filling, room = [], capacity
        free = dict()

        def take(size: int) -> None:
            free[size] = free.get(size, left[size]) - 1
            filling.append(size)

        k = len(lengths)
        while (k := bisect_right(lengths, room, hi=k)):
            size = lengths[k - 1]
            uses = min(free.get(size, left[size]), room // size)
            for _ in range(uses):
                take(size)
            room -= uses * size
            k -= 1
        if room and len(filling) > 1:
            smallest = filling[-1]
            for size in free:  # what the filling has used up is not there for the exchange
                there[size] = free[size] > 0
            for total in range(smallest + room, smallest, -1):
                pairs = np.flatnonzero(there[1:total // 2 + 1]
                                       & there[total - 1:total - total // 2 - 1:-1]) + 1
                pair = next((int(a) for a in pairs[::-1]
                             if 2 * a != total or free.get(a, left[a]) > 1), None)
                if pair:
                    free[filling.pop()] += 1
                    take(pair)
                    take(total - pair)
                    break
            for size in free:
                there[size] = True
        used = {size: filling.count(size) for size in set(filling)}
        times = min(left[size] // n for size, n in used.items())
        for size, n in used.items():
            left[size] -= times * n
            if not left[size]:
                lengths.remove(size)
                there[size] = False
        fillings.append((times, sorted(filling, reverse=True)))
    return fillings


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (as ``write_pieces`` writes them)."""
    spark = pieces.sparkSession
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = per_task.select("length", "task", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    # At most ``capacity`` rows come to the driver, and the plan has a few rows for each of them.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(
        F.count("*").alias("n")).collect()}
    rows, sequence, ranks = [], 0, dict.fromkeys(counts, 0)
    for times, filling in plan_fillings(counts, capacity):
        offset = 0
        for size in dict.fromkeys(filling):
            n = filling.count(size)
            rows.append((size, ranks[size], sequence, n, offset))
            ranks[size] += times * n
            offset += size * n
        sequence += times
    places = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(places)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        size, first, sequence, n, offset = shared.value.T
        key = np.array(list(zip(size, first)), dtype="i8,i8")
        wanted = np.empty(len(length), dtype=key.dtype)
        wanted["f0"], wanted["f1"] = length, rank
        at = np.searchsorted(key, wanted, side="right") - 1
        nth = rank.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // n[at],
                             "offset": offset[at] + nth % n[at] * size[at]})

    return (pieces.join(before, ["length", "task"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens.

    A null or empty text is a piece with the end token alone. Rows with the same ``doc_id`` are
    packed separately; other columns are ignored; no documents give no rows.
    """
    path = new_output_path(docs.sparkSession, "token-pieces")
    write_pieces(docs, tokenizer, path, capacity=capacity)
    return pack_pieces(docs.sparkSession.read.parquet(path), capacity)


def pack_documents_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Pack ``documents`` into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          tokenizer_path("word_bpe_49k.json", folder))

"""Corpora as files of packed token ids, in the order of their document ids.

Each row of a token file is a page: whole documents, one after another, whose ids are packed by
Simple-8b coding. Every 64-bit word holds a 4-bit selector and as many ids of one width as fit into
the other 60 bits. Ids are cut into blocks of 128 that start at a word of their own; a page lists the
words of each block, so that all blocks are packed and unpacked side by side.
"""

from __future__ import annotations

import zlib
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

#: Ids in a word and bits of each, by selector. The last selector is the escape: one id of any size.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTHS = 60 // COUNTS
BLOCK = 128
PAGE_SCHEMA = ("shard int, start long, doc_ids array<long>, sizes array<long>, "
               "block_words binary, words binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of ``ids`` (below 2**60), and the number of words in each block."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    values = np.zeros((blocks + 1) * BLOCK, dtype=np.uint64)
    values[:n] = ids
    # Bits of each id, from its exponent as a floating-point number; 0 has none.
    widths = np.maximum((values[:blocks * BLOCK].astype(np.float64).view(np.int64) >> 52) - 1022, 0)
    widths = widths.astype(np.uint8).reshape(blocks, BLOCK)
    choice = np.full((blocks, BLOCK), len(COUNTS) - 1, dtype=np.uint8)
    widest, span = widths, 1  # of an id and the next ones, as many as a word of each kind holds
    for s in range(len(COUNTS) - 2, -1, -1):
        while span < COUNTS[s]:
            step = min(span, int(COUNTS[s]) - span)
            widest, span = widest.copy(), span + step
            np.maximum(widest[:, :-step], widest[:, step:].copy(), out=widest[:, :-step])
        choice[widest <= WIDTHS[s]] = s
    at, row, starts = np.zeros(blocks, dtype=np.int64), np.arange(blocks), []
    while len(row):
        starts.append(row * BLOCK + at)
        at = at + COUNTS[choice[row, at]]
        row, at = row[at < BLOCK], at[at < BLOCK]
    starts = np.sort(np.concatenate(starts)) if starts else np.zeros(0, dtype=np.int64)
    kinds, words = choice.reshape(-1)[starts], np.zeros(len(starts), dtype=np.uint64)
    for s in np.unique(kinds):
        mine = starts[kinds == s]
        word = np.full(len(mine), int(s) << 60, dtype=np.uint64)
        room = BLOCK - mine % BLOCK
        for i in range(int(COUNTS[s])):
            word |= np.where(i < room, values[mine + i], np.uint64(0)) << np.uint64(i * WIDTHS[s])
        words[kinds == s] = word
    return words, np.bincount(starts // BLOCK, minlength=blocks).astype(np.uint8)


def unpack(words: np.ndarray, block_words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` turned into ``words``."""
    s = (words >> np.uint64(60)).astype(np.int64)
    first = np.cumsum(block_words, dtype=np.int64) - block_words
    before = np.cumsum(COUNTS[s]) - COUNTS[s]
    block = np.repeat(np.arange(len(block_words)), block_words)
    at = before - before[first][block] + block * BLOCK if len(words) else before
    out = np.zeros(len(block_words) * BLOCK, dtype=np.uint64)
    for k in np.unique(s):
        mine = s == k
        i = np.arange(COUNTS[k])
        mask = np.uint64((1 << int(WIDTHS[k])) - 1)
        values = (words[mine][:, None] >> (i * WIDTHS[k]).astype(np.uint64)) & mask
        places = at[mine][:, None] + i
        inside = places < (block[mine][:, None] + 1) * BLOCK
        out[places[inside]] = values[inside]
    return out[:n]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0,
                      joined_by_space: bool = True) -> None:
    """Encode every whole ``text`` and write pages of ids to ``path``, in ascending ``doc_id`` order.

    ``end_id`` follows each document. A null text counts as empty; documents of the same id stay
    beside each other in any order; null ids come first. Other columns are ignored.
    """
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, joined_by_space).encode, np.uint32(end_id).tobytes()
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch):
                texts = [x or "" for x in part.column("text").to_pylist()]
                ids = [x + end for x in encode(texts)]
                sizes = [len(x) // 4 for x in ids]
                words, block_words = pack(np.frombuffer(b"".join(ids), dtype="<u4"))
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "start": pa.array([start], pa.int64()),
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes], pa.list_(pa.int64())),
                    "block_words": pa.array([block_words.tobytes()], pa.binary()),
                    "words": pa.array([words.astype("<u8").tobytes()], pa.binary())})
                start += sum(sizes)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pages, PAGE_SCHEMA).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens``, ``ids_crc32`` (of its ids as little-endian 32-bit integers)."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(path)
    sizes = pages.select("shard", F.aggregate("sizes", F.lit(0).cast("long"),
                                              lambda a, x: a + x).alias("n"))
    # One row for each file: few enough to be put in order at once.
    shards = (sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                sizes = np.array(page["sizes"], dtype=np.int64)
                ids = unpack(np.frombuffer(page["words"], dtype="<u8"),
                             np.frombuffer(page["block_words"], dtype=np.uint8), int(sizes.sum()))
                data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(sizes)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([page["shard"]] * len(sizes), pa.int32()),
                    "doc_id": pa.array(page["doc_ids"], pa.int64()),
                    "at": pa.array(page["start"] + ends - sizes, pa.int64()),
                    "n_tokens": pa.array(sizes, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(data[4 * (e - n):4 * e])
                                           for e, n in zip(ends, sizes)], pa.int64())})

    found = pages.mapInArrow(documents, "shard int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write ``documents`` as token files under the shared folder and list what they hold."""
    path = new_output_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"),
                      tokenizer_path("byte_bpe_50k.json", folder), path)
    return read_token_files(spark, path)

"""Documents that contain passages of a benchmark, copied or edited.

Runs of four words that a benchmark item shares with a document are seeds. Around each seed, the item is
aligned with the document by Smith-Waterman, which bears changed, missing and added words. Common phrases
are seeds too, as they may be all that an edited copy has kept; passages with too few of the item's words
to reach the score aren't aligned.

Items are few beside documents. They are sent to all tasks in blocks of a fixed size, one pass each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.llm.textarrays import Words, slices
from fieldobs.sources.tables import read_table

SEED_WORDS = 4
#: A document contains an item from this share of a perfect alignment's score on.
MIN_SCORE = 0.5
#: Alignment: an equal word, a different word, a word that only one side has.
MATCH, MISMATCH, GAP = 2, -1, -1
#: Characters of benchmark text that a task holds at once.
BLOCK_CHARS = 4_000_000
_TABLE_BITS = 20
MATCHES = "array<struct<item_id:bigint,score:double,at_word:bigint>>"


@dataclass(frozen=True)
class Items:
    """Benchmark items as word hashes, and their seeds in order of hash."""

    item_ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray

    @staticmethod
    def of(item_ids: list[int], texts: list[str]) -> Items:
        words = Words(pa.array(texts, pa.string()), plain=True)
        hashes = words.hashes()
        seeds, at = words.grams(hashes, SEED_WORDS)
        item, order = words.text[at], np.argsort(seeds, kind="stable")
        return Items(item_ids, np.split(hashes, words.first[1:-1]), seeds[order], item[order],
                     (at - words.first[item])[order])

    def hits(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a word's number in the texts and a seed's number, where their runs are equal."""
        mask = np.uint64((1 << _TABLE_BITS) - 1)
        table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        table[self.seeds & mask] = True
        found, at = words.grams(hashes, SEED_WORDS)
        likely = table[found & mask]
        found, at = found[likely], at[likely]
        low = np.searchsorted(self.seeds, found)
        n = np.searchsorted(self.seeds, found, side="right") - low
        first = np.cumsum(n) - n
        return np.repeat(at, n), np.arange(n.sum()) + np.repeat(low - first, n)


def alignment_scores(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment of an item with each row of ``passages``, 1 if it occurs unchanged."""
    steps = np.arange(passages.shape[1], dtype=np.int32) * -GAP
    last = np.zeros((len(passages), passages.shape[1] + 1), dtype=np.int32)
    best = np.zeros(len(passages), dtype=np.int32)
    for word in item:
        new = np.where(passages == word, MATCH, MISMATCH) + last[:, :-1]
        new = np.maximum(np.maximum(new, last[:, 1:] + GAP), 0)
        # A gap along the row costs the same at each step, so a running maximum finds the best one.
        last[:, 1:] = np.maximum.accumulate(new + steps, axis=1) - steps
        best = np.maximum(best, last.max(axis=1))
    return best / (MATCH * len(item))


def matches(texts: pa.Array, items: Items, min_score: float = MIN_SCORE) -> list[list[dict]]:
    """For each text, the items that it contains, each once with its best score."""
    out: list[list[dict]] = []
    for part in slices(pa.record_batch({"text": texts})):
        words = Words(part.column(0), plain=True)
        hashes = words.hashes()
        at, seed = items.hits(words, hashes)
        item, text, found = items.seed_item[seed], words.text[at], {}
        # Where the item would begin; seeds of one passage agree on it but for added or missing words.
        begin = at - items.seed_at[seed]
        order = np.argsort(item, kind="stable")
        for hits in np.split(order, np.flatnonzero(np.diff(item[order])) + 1) if len(order) else ():
            i = item[hits[0]]
            size = len(items.words[i])
            pad = 4 + size // 4
            places = np.unique(np.stack([text[hits], begin[hits] // pad * pad]), axis=1)
            spread = np.arange(-pad, size + 2 * pad)
            for some in range(0, places.shape[1], 4096):
                owner, start = places[:, some:some + 4096]
                where = start[:, None] + spread
                inside = (where >= words.first[owner][:, None]) & (where < words.first[owner + 1][:, None])
                # Words of other texts match nothing: no item has the hash 0.
                passages = np.where(inside, hashes[np.clip(where, 0, len(hashes) - 1)], np.uint64(0))
                # Each matched word of the passage adds at most one word's share to the score.
                enough = np.isin(passages, items.words[i]).sum(axis=1) >= min_score * size
                for t, s, score in zip(owner[enough], start[enough],
                                       alignment_scores(items.words[i], passages[enough])):
                    if score >= min_score and score > found.get((t, i), (0,))[0]:
                        found[t, i] = float(score), int(max(s - words.first[t], 0))
        rows: list[list[dict]] = [[] for _ in range(len(part))]
        for (t, i), (score, place) in sorted(found.items()):
            rows[t].append({"item_id": items.item_ids[i], "score": score, "at_word": place})
        out += rows
    return out


def blocks(benchmark: DataFrame, chars: int = BLOCK_CHARS) -> Iterator[Items]:
    """The benchmark's items, as many at a time as have ``chars`` characters."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= chars:
            yield Items.of(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield Items.of(ids, texts)


def _contained(docs: DataFrame, items: Items) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(MATCHES)
    def look(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                   ("at_word", pa.int64())]))
        return pa.array(matches(texts, shared.value), kind)

    return look(docs["text"])


def contained_items(docs: DataFrame, benchmark: DataFrame) -> Column:
    """For ``docs.text``, an array of the benchmark items that it contains (``item_id``, ``score`` from
    0.5 to 1, and ``at_word``, where about the passage begins).

    Case and punctuation don't matter. Null and empty texts contain nothing. Items of fewer than four
    words are not looked for, as ordinary texts have them too.
    """
    found = [_contained(docs, items) for items in blocks(benchmark)]
    return F.concat(*found) if found else F.array().cast(MATCHES)


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = contained_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    return docs.where(F.size(contained_items(docs, read_table(spark, data_dir, "benchmark"))) == 0)

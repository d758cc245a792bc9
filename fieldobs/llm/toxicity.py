"""Toxicity scores from a sparse linear model of words, word pairs and skip-grams.

The model is a logistic regression trained by FTRL-proximal updates: each feature has its own
learning rate, and L1 regularisation leaves all but a few weights at zero. Those few are sent to every
task. Features are hashes, so there is no vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.llm.textarrays import Words, mixed, slices
from fieldobs.sources.tables import read_table

#: A document is toxic from this score on.
THRESHOLD = 0.3
#: Labelled documents that a model learns from at most, those with the smallest hashes of their ids.
TRAINING_ROWS = 8_000
EPOCHS = 4
#: Training rows that a feature must occur in.
LEAST_ROWS = 3
#: FTRL-proximal: learning rate, its smoothing, L1 and L2 strength.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 1.0
_TABLE_BITS = 20


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and 32-bit hashes of the words, of pairs of neighbours, and of pairs with a gap of one."""
    words = Words(texts, plain=True)
    one = words.hashes()
    two, at_two = words.grams(one, 2)
    skip = np.flatnonzero(words.text[2:] == words.text[:-2])
    apart = mixed(one[skip] * np.uint64(3) + mixed(one[skip + 2]))
    return (np.concatenate([words.text, words.text[at_two], words.text[skip]]),
            (np.concatenate([one, two, apart]) >> np.uint64(32)).astype(np.uint32))


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, in order of their hashes."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is toxic. A feature counts once, however often a text has it."""
        mask = np.uint32((1 << _TABLE_BITS) - 1)
        table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        table[self.hashes & mask] = True
        total, first = np.full(len(texts), self.bias), 0
        for part in slices(pa.record_batch({"text": texts})):
            text, found = features(part.column(0))
            likely = table[found & mask]
            text, found = text[likely], found[likely]
            at = np.searchsorted(self.hashes, found)
            known = at < len(self.hashes)
            known[known] = self.hashes[at[known]] == found[known]
            pairs = np.unique(np.stack([text[known], at[known]]), axis=1)
            total[first:first + len(part)] += np.bincount(
                pairs[0], self.weights[pairs[1]], minlength=len(part))
            first += len(part)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> ToxicityModel:
    """FTRL-proximal over rows of distinct feature hashes and their labels of 0 or 1."""
    # A feature of a row or two says nothing about others. Most go by a small table of counts.
    mask, seen = np.uint32((1 << 24) - 1), np.zeros(1 << 24, dtype=np.uint8)
    for r in rows:
        seen[r & mask] = np.minimum(seen[r & mask], 254) + 1
    rows = [r[seen[r & mask] >= LEAST_ROWS] for r in rows]
    hashes = np.unique(np.concatenate([*rows, np.zeros(0, np.uint32)]))
    # The last column is the bias.
    rows = [np.append(np.searchsorted(hashes, r), len(hashes)) for r in rows]
    z, n = np.zeros(len(hashes) + 1), np.zeros(len(hashes) + 1)

    def weights(i) -> np.ndarray:
        pull = np.sign(z[i]) * L1 * (i != len(hashes))
        w = (pull - z[i]) / ((BETA + np.sqrt(n[i])) / ALPHA + L2)
        return np.where(np.abs(z[i]) > np.abs(pull), w, 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i = rows[k]
            w = weights(i)
            gap = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[k]
            z[i] += gap - (np.sqrt(n[i] + gap * gap) - np.sqrt(n[i])) / ALPHA * w
            n[i] += gap * gap
    w = weights(np.arange(len(z)))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(hashes[kept], w[kept], float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Only their features come to one place, not their texts. Without labels every score is 0.5.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, found = features(part.column("text"))
                order = np.lexsort((found, text))
                text, found = text[order], found[order]
                new = np.ones(len(text), dtype=bool)
                new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
                ends = np.searchsorted(text[new], np.arange(1, len(part)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"),
                     pa.array([x.tobytes() for x in np.split(found[new], ends)], pa.binary())],
                    names=["doc_id", "toxic", "features"])

    learnt = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
              .mapInArrow(extract, "doc_id long, toxic int, features binary").toArrow())
    order = np.argsort(learnt["doc_id"].to_numpy(), kind="stable")
    rows = [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in learnt["features"]]
    return fit([rows[i] for i in order], learnt["toxic"].to_numpy()[order])


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The score of a text column, between 0 and 1; null counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)


def held_in(doc_id: str = "doc_id") -> Column:
    """Three quarters of the documents, which a model may learn from; the rest can test it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 != 2


def score_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a model that has seen labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs, read_table(spark, data_dir, "labels").where(held_in()))
    return docs.select("doc_id", (~held_in()).alias("held_out"), toxicity("text", model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not toxic, by a model trained on all labels in ``data_dir``."""
    model = train(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity("text", model) < THRESHOLD)

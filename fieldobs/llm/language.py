"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit, a binary classifier of byte trigrams tells the
languages that have it from those that don't, by the trigrams' frequencies on either side. A text
gets the language whose codeword loses least against the classifiers' margins, bits that separate
their sides better weighing more. The codewords differ in many bits, so a few wrong ones do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.llm.textarrays import slices, utf8
from fieldobs.sources.tables import read_table

GRAM_BITS = 14
#: Trigrams whose evidence counts in full; longer texts are judged by the same amount.
EVIDENCE = 60
#: A text is ambiguous when its language is less likely than this.
SURE = 0.7
UNKNOWN = "und"


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams in lower case, each text between spaces, and where each text's begin."""
    data, offsets = utf8(pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), "  ", ""))
    wide = data.astype(np.uint32)
    hashes = wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA77) \
        + wide[2:] * np.uint32(0xC2B2AE3D)
    inside = np.ones(len(hashes), dtype=bool)  # not across the border to the next text
    for back in (1, 2):
        inside[offsets[1:-1] - back] = False
    hashes = (hashes ^ (hashes >> np.uint32(15))) >> np.uint32(32 - GRAM_BITS)
    return hashes[inside], offsets - 2 * np.arange(len(offsets))


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` languages: all ways to divide up to seven of them, else
    as many random ones as keep rows far apart."""
    if n <= 7:
        ways = np.arange(1, 1 << max(n - 1, 0))
        return np.where(ways >> np.arange(n)[:, None] & 1, 1, -1)
    draw = np.random.default_rng(n)
    bits = 15 * int(np.ceil(np.log2(n)))
    return np.stack([draw.permutation(np.arange(n) % 2 * 2 - 1) for _ in range(bits)], axis=1)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # of each trigram, by bit
    trust: np.ndarray  # of each bit

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(
            zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        losses = []
        for part in slices(pa.record_batch({"text": texts})):
            found, offsets = grams(part.column(0))
            n = np.diff(offsets)
            margins = np.stack([np.add.reduceat(w[found], offsets[:-1], dtype=np.float64)
                                * np.minimum(1, EVIDENCE / n) for w in self.weights]
                               or [np.zeros(len(part))])
            codes = self.codes.T if len(self.weights) else np.zeros((1, 1))
            trust = self.trust if len(self.weights) else np.ones(1)
            losses.append(np.stack([trust @ np.logaddexp(0, -margins * c[:, None])
                                    for c in codes.T]))
        loss = np.concatenate(losses, axis=1) if losses else np.zeros((len(self.languages), 0))
        chance = np.exp(loss.min(axis=0) - loss)
        best = loss.argmin(axis=0)
        score = np.where(lettered, 1 / chance.sum(axis=0), 0.0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], score


def train(docs: DataFrame) -> LanguageModel:
    """Learn from all rows with a ``lang`` and a letter in their ``text``. Tasks count trigrams; only
    a table of languages by trigrams comes to the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                found, offsets = grams(part.column("text"))
                names = part.column("lang").dictionary_encode()
                kind = np.repeat(names.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
                table = np.bincount((kind << GRAM_BITS) + found,
                                    minlength=len(names.dictionary) << GRAM_BITS)
                for lang, row in zip(names.dictionary.to_pylist(), table.reshape(-1, 1 << GRAM_BITS)):
                    totals[lang] = totals.get(lang, 0) + row
        for lang, row in totals.items():
            at = np.flatnonzero(row)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()),
                                   "gram": pa.array(at, pa.int32()), "n": pa.array(row[at], pa.int64())})

    counts = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "text").mapInArrow(count, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    rows = [place[x] for x in counts["lang"].to_pylist()]
    table[rows, counts["gram"].to_numpy()] += counts["n"].to_numpy()
    shares, codes = table / table.sum(axis=1, keepdims=True), codewords(len(languages))
    weights, trust = [], []
    for code in codes.T:
        on, off = shares[code > 0].mean(axis=0), shares[code < 0].mean(axis=0)
        weights.append((np.log(on) - np.log(off)).astype(np.float32))
        trust.append(((on - off) * weights[-1]).sum())
    return LanguageModel(languages, codes, np.array(weights), np.array(trust) / max(sum(trust), 1e-9))


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    Null, and text without a letter, gives ``und`` with a score of 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        names, score = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score),
                                           pa.array(score < SURE)], ["lang_pred", "score", "ambiguous"])

    return predict(text)


def held_in(doc_id: str = "doc_id") -> Column:
    """Two thirds of the documents, which a model may learn from; the rest can test it."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 != 1


def identify_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(held_in()))
    return docs.withColumn("found", language("text", model)).select(
        "doc_id", (~held_in()).alias("held_out"), "found.*")

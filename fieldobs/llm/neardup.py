"""Classes of near-duplicate documents, by order-aware MinHash and alignment.

Two documents are near duplicates if they share four fifths of their runs of five words, in the same
order. Each document gets several sketches: the runs with the three smallest hashes, in text order, where
the second occurrence of a run counts as another run. Documents with an equal sketch are candidates, and
an alignment of the whole texts decides. Linked documents form a class.

Equal texts are compared once. Small buckets of candidates are compared pair by pair. A larger one comes from
common runs, which more than a few texts have. Two near duplicates in it either share one of their rarer runs,
and are looked up by these, or have only common runs in common. Then each consists of common runs to four fifths
and one of them to eight ninths, or they would not be near. Such a ``core`` is the hub that others are aligned
with: first the one that most others resemble, and the same within the smaller buckets that two equal sketches
make. As long as a bucket holds several classes, more of its cores are aligned with the members of other classes
that have enough common runs, several times as many in each round. So in the end, any two documents of a bucket
are in one class, have been aligned, or cannot be near duplicates.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fieldobs.llm.textarrays import Words, mixed, slices
from fieldobs.session import new_output_path
from fieldobs.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches for each document, and runs in each. Documents at the limit share one of them with a
#: chance of 1 - (1 - 0.8**3)**16, more than 0.9999.
SKETCHES, SKETCH_RUNS = 16, 3
#: Of two near duplicates that have only common runs in common, one has at least this share of them.
CORE = 2 * SIMILARITY / (1 + SIMILARITY) - 1e-9
#: Buckets of up to so many documents are compared pair by pair.
SMALL_BUCKET = 8
#: Texts with fewer common runs than four fifths are looked up by so many of their rarer runs. Near duplicates
#: among them share nearly a third of those, so they miss each other once in thousands of times.
RARER_RUNS = 24
#: A text's runs are counted in so many parts by hash, to rule out pairs without their texts.
PARTS = 256
#: Each round aligns so many times more members of a bucket with the others than the round before.
MORE_HUBS = 32


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Labelled hashes of each text's runs of words, in order, and the number of the first in each
    text (with the total at the end). A shorter text is one run; one without words has none."""
    words = Words(texts, plain=True)
    hashes = words.hashes()
    found, at = words.grams(hashes, SHINGLE_WORDS)
    text, n = words.text[at], np.diff(words.first)
    for k in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(n == k)
        whole = sum(mixed(hashes[words.first[short] + i] + np.uint64(i)) for i in range(k))
        found, text = np.append(found, whole).astype(np.uint64), np.append(text, short)
    order = np.argsort(text, kind="stable")
    found, text = found[order], text[order]
    order = np.lexsort((found, text))
    again = np.zeros(len(found), dtype=bool)
    again[1:] = (found[order][1:] == found[order][:-1]) & (text[order][1:] == text[order][:-1])
    places = np.arange(len(found))
    nth = np.zeros(len(found), dtype=np.uint64)
    nth[order] = places - np.maximum.accumulate(np.where(again, 0, places))
    return mixed(found + nth), np.searchsorted(text, np.arange(len(n) + 1)), words


def sketches(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of sketches for each text that has runs."""
    starts = first[:-1][np.diff(first) > 0]
    sizes = np.diff(np.append(starts, len(found)))
    owner, out = np.repeat(np.arange(len(starts)), sizes), []
    for k in range(SKETCHES):
        ranks = mixed(found ^ np.uint64(0x632BE59BD9B4E019 * (k + 1) & (1 << 64) - 1))
        chosen = np.zeros((SKETCH_RUNS, len(starts)), dtype=np.int64)
        for i in range(SKETCH_RUNS):
            smallest = np.minimum.reduceat(ranks, starts)
            at = np.flatnonzero(ranks == smallest[owner])
            chosen[i, owner[at[::-1]]] = at[::-1]
            ranks[chosen[i]] = np.uint64((1 << 64) - 1)
        total = np.full(len(starts), k, dtype=np.uint64)
        for at in np.sort(chosen, axis=0):
            total = mixed(total * np.uint64(3) + found[at])
        out.append(total)
    return np.stack(out, axis=1)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words_key`` (equal for texts of equal words), ``n`` runs, ``sketches``, and ``counts``
    of the runs by hash, each modulo 256."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, first, words = runs(part.column("text"))
                n = np.diff(first)
                keys = iter(sketches(found, first).view(np.int64).tolist() if n.any() else ())
                # The sum of the labelled runs, each with its place, stands for the whole text.
                place = np.arange(len(found)) - np.repeat(first[:-1], n)
                sums = np.append(np.uint64(0), np.cumsum(mixed(found + place.astype(np.uint64))))
                parts = np.repeat(np.arange(len(n)), n) * PARTS + (found % np.uint64(PARTS)).astype(np.int64)
                counts = np.bincount(parts, minlength=len(n) * PARTS).astype(np.uint8).reshape(-1, PARTS)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n": pa.array(n, pa.int64()),
                    "counts": pa.array([x.tobytes() for x in counts], pa.binary()),
                    "words_key": pa.array((sums[first[1:]] - sums[first[:-1]]).view(np.int64)),
                    "sketches": pa.array([next(keys) if k else [] for k in n], pa.list_(pa.int64()))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n long, counts binary, words_key long, sketches array<long>")


def stored(frame: DataFrame, name: str) -> DataFrame:
    path = new_output_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def buckets(sketched: DataFrame) -> DataFrame:
    """``key``, ``doc_id``, ``n`` and the bucket's ``size`` for documents that share a bucket. Those of
    two equal sketches are ``narrow``: each is a part of another bucket."""
    k = F.col("sketches")
    keys = F.concat(k, F.transform(k, lambda x, i: F.xxhash64(x, F.element_at(
        k, ((i + 1) % SKETCHES + 1).cast("int")))))
    rows = sketched.select("doc_id", "n", F.posexplode(keys).alias("at", "key")).select(
        "doc_id", "n", "key", (F.col("at") >= SKETCHES).alias("narrow"))
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(sizes, "key")


def to_align(pairs: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b``, each once, of the documents ``x`` and ``y`` whose lengths are near enough."""
    return (pairs.where("x.doc_id != y.doc_id")
            .where(F.least("x.n", "y.n") >= SIMILARITY * F.greatest("x.n", "y.n"))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
            .distinct())


@F.arrow_udf(BooleanType())
def may_be_near(a: pa.Array, b: pa.Array, n: pa.Array) -> pa.Array:
    """False only for texts, of ``n`` runs together, whose ``counts`` show that they are no near duplicates:
    the counts never differ by more than the runs that only one text has."""
    def rows(counts: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(counts.to_pylist()), dtype=np.uint8).reshape(-1, PARTS)

    apart = rows(a) - rows(b)
    differ = np.minimum(apart, -apart).sum(axis=1, dtype=np.int64)
    most = (1 - SIMILARITY) / (1 + SIMILARITY) * n.to_numpy(zero_copy_only=False)
    return pa.array(differ <= most + 1e-6)


def small_bucket_pairs(rows: DataFrame) -> DataFrame:
    small = rows.where(F.col("size") <= SMALL_BUCKET).groupBy("key").agg(
        F.collect_list(F.struct("doc_id", "n")).alias("some"))
    return small.select("some", F.explode("some").alias("x")).select("x", F.explode("some").alias("y"))


def run_shares(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """For each document of ``ids``, with ``n`` runs: how many of them are ``common``, which means that more than
    ``SMALL_BUCKET`` of these documents have them, and the ``rarer`` runs to look it up by."""
    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, first, _ = runs(part.column("text"))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "runs": pa.ListArray.from_arrays(
                    pa.array(first, pa.int32()), pa.array(found.view(np.int64)))})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(ids, "doc_id", "left_semi")
    listed = stored(texts.mapInArrow(list_runs, "doc_id long, runs array<long>"), "runs")
    each = listed.select("doc_id", F.size("runs").cast("long").alias("n"), F.explode("runs").alias("run"))
    held = each.join(each.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1"), "run")
    is_common = F.col("texts") > SMALL_BUCKET
    counted = held.groupBy("doc_id", "n").agg(
        F.count_if(is_common).alias("common"), F.collect_list(F.when(~is_common, F.col("run"))).alias("rarer"))
    few = F.slice(F.array_sort("rarer"), 1, RARER_RUNS)
    return stored(counted.withColumn("rarer", F.when(
        F.col("common") >= SIMILARITY * F.col("n") - 1e-6, F.col("rarer")).otherwise(few)), "run-shares")


def several_classes(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that hold several classes, with their ``class_id`` and how many ``peers``
    of that class the bucket has."""
    named = stored(members.drop("class_id", "peers").join(classes, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")), "named")
    peers = named.groupBy("key", "class_id").agg(F.count("*").alias("peers"))
    apart = peers.groupBy("key").agg(F.count("*").alias("classes")).where("classes > 1").select("key")
    apart = apart.join(members.where("core").select("key"), "key", "left_semi")
    return named.join(peers.join(apart, "key"), ["key", "class_id"])


def linked_documents(docs: DataFrame, sketched: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of each document that has near duplicates."""
    rows = stored(buckets(sketched), "buckets")
    large = rows.where(F.col("size") > SMALL_BUCKET)
    shares = run_shares(docs, large.select("doc_id"))
    liked = rows.groupBy("doc_id").agg(F.sum("size").alias("likes"))
    members = large.join(shares.drop("rarer").where(F.col("common") >= SIMILARITY * F.col("n") - 1e-6), ["doc_id", "n"]).join(
        liked, "doc_id").select(
        "key", "narrow", "doc_id", "n", "common", (F.col("common") >= CORE * F.col("n")).alias("core"), "likes",
        F.col("doc_id").alias("class_id"), F.lit(1).alias("peers"))
    # A rarer run is in SMALL_BUCKET texts at most.
    rarer = shares.select("doc_id", "n", F.explode("rarer").alias("key"), F.lit(1).alias("size"))
    pairs, links, n_hubs = small_bucket_pairs(rows).unionByName(small_bucket_pairs(rarer)), None, 1
    while True:
        # Members of small classes go first: once they are aligned with all others, the bucket is done.
        again = links is not None
        hubs = stored(members.where("core").groupBy(
            "key", F.pmod(F.xxhash64("doc_id"), F.lit(n_hubs)).alias("part")).agg(
            F.min(F.struct("peers", (-F.col("likes")).alias("rank"), "doc_id", "n", "common", "class_id",
                           *["counts"] * again)).alias("hub")
        ).select("key", "hub"), "hubs")
        shared = F.least("common", "hub.common")  # at most
        stars = members.join(hubs, "key").where("class_id != hub.class_id").where(
            shared >= SIMILARITY * (F.col("n") + F.col("hub.n") - shared) - 1e-6)
        if again:
            stars = stars.where(may_be_near("counts", "hub.counts", F.col("n") + F.col("hub.n")))
        stars = stars.select(
            F.struct("hub.doc_id", "hub.n").alias("x"), F.struct("doc_id", "n").alias("y"))
        found = stored(align(docs, to_align(stars if again else stars.unionByName(pairs))), "near")
        if not again:
            links = components(found)
        elif not found.isEmpty():
            links = components(found.unionByName(links.select(
                F.col("doc_id").alias("a"), F.col("class_id").alias("b"))))
        left = members.where("NOT narrow").join(
            hubs.select("key", "hub.doc_id"), ["key", "doc_id"], "left_anti")
        left = several_classes(left, links)
        members = stored(left if again else left.join(counts, "doc_id"), "members")
        if members.isEmpty():
            return links
        n_hubs *= MORE_HUBS


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared runs in the same order, of all runs of two texts.

    Only runs whose places differ by less than the band are aligned. At the similarity that is asked
    for, no more runs than that can be missing on either side.
    """
    band = (1 - SIMILARITY) * (len(a) + len(b))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    order = at_b[near][np.argsort(at_a[near])]
    if (np.diff(order) > 0).all():
        n = len(order)
    else:
        ends: list[int] = []  # of the shortest rising sequence of each length
        for x in order.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        n = len(ends)
    return n / max(1, len(a) + len(b) - n)


def align(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose whole texts are near duplicates."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text_b"):
                (a, first_a, _), (b, first_b, _) = (runs(part.column(c)) for c in ("text_a", "text_b"))
                alike = [similarity(a[i:j], b[k:m]) >= SIMILARITY for i, j, k, m in zip(
                    first_a, first_a[1:], first_b, first_b[1:])]
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id that links lead to, for each linked document.

    Each round ties every document's neighbours to the smallest of them, first the larger ones and then
    the smaller ones, until every class is a star around its smallest id.
    """
    before = None
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u != v").distinct(), "links")
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("class_id"))
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.withColumnRenamed("m", "v")).where("u != v").distinct(), "links")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for every document: the smallest ``doc_id`` among its near duplicates.

    Case and punctuation don't matter. Null texts and texts without words are in no one's class but
    their own. A row without an id gets the class of its equals, but gives no class its name. Other columns
    are ignored; ``doc_id`` must name a row.
    """
    sketched = stored(sketch_documents(docs), "sketches")
    first = sketched.where("n > 0 AND doc_id IS NOT NULL").groupBy("words_key", "n").agg(
        F.min(F.struct("doc_id", "sketches")).alias("one"))
    linked = linked_documents(docs, first.select("one.*", "n"), sketched.select(
        "doc_id", "counts")).withColumnRenamed("doc_id", "first_id")
    named = first.select("words_key", "n", F.col("one.doc_id").alias("first_id")).join(
        linked, "first_id", "left").select("words_key", "n", F.coalesce("class_id", "first_id").alias("class_id"))
    return sketched.select("doc_id", "words_key", "n").join(named, ["words_key", "n"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def duplicate_classes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_classes(read_table(spark, data_dir, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest ``doc_id``."""
    others = stored(duplicate_classes(docs).where("doc_id != class_id").select("doc_id"), "duplicates")
    return docs.join(others, "doc_id", "left_anti")

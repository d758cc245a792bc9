"""Ranked search against the scores of all documents."""

import math
import random
import re
from collections import Counter

from fieldobs.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranking(docs, items):
    found = [(i, terms(t)) for i, t in docs if i is not None]
    sizes = [c.total() for _, c in found if c]
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, counts in found:
            factor = 25 + 75 * counts.total() * len(sizes) // max(1, sum(sizes))
            score = sum(n * math.floor(1000 * math.log((2 * len(sizes) + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * factor))
                        for t, n in terms(text).items() if counts[t])
            scored.append((-score, doc))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scored)[:10]) if s < 0]
    return sorted(out)


def searched(spark, docs, items):
    docs = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n long, score long")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, lexical.rank_documents(docs.repartition(3), items).collect()))


def test_equals_scores_of_all_documents(spark):
    rng = random.Random(8)
    names = [f"{a}{b}" for a in "abcdefghijklmnop" for b in ("", "1", "é", "ÉX", "-ok")]
    chances = [1 / (i + 1) for i in range(len(names))]
    docs = [(i * 3 - 50, " ".join(rng.choices(names, chances, k=rng.randrange(1, 90)))) for i in range(700)]
    docs += [(9000, docs[5][1]), (9001, docs[5][1]), (9002, None), (9003, ""), (9004, "..."), (None, docs[5][1]),
             (9005, " ".join(rng.choices(names, k=60_000)))]
    items = [(i, " ".join(rng.choices(names, k=12))) for i in range(30)]
    items += [(1, "a A a"), (70, None), (71, "?"), (72, "unknown words"), (73, docs[5][1])]
    assert searched(spark, docs, items) == ranking(docs, items)


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 5} c") for i in range(40)]
    items = [(i, f"a{i} b{i}") for i in range(6)]
    monkeypatch.setattr(lexical, "BLOCK_CHARS", 10)
    assert searched(spark, docs, items) == ranking(docs, items)


def test_empty_tables(spark):
    assert searched(spark, [], [(1, "a")]) == searched(spark, [(1, "a")], []) == []


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(lexical, "PIECE_BYTES", 7)
    text = "some words, of MANY lengths " * 9
    parts = list(lexical.terms(text))
    assert len(parts) > 9 and sum(parts, []) == [t.encode() for t in TERM.findall(text.translate(LOWER))]

"""Text-corpus operators against brute force on small tables made up for the tests.

Every table has null and empty texts, a very long text, exact copies and columns with clashing names.
"""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fieldobs.llm import (chat, decontamination, fingerprints, language, linededup, neardup, repeats,
                          toxicity)

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, line long, "
          "score double, found string")


def words(seed, n, letters="abcdefghij"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(n)]


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, f"site{i % 12}", len(t or ""), 1, 2, 0.5, "x")
                                  for i, t in enumerate(texts)], SCHEMA).repartition(3)


def edited(text, at):
    said = text.split()
    for i in at:
        said[i] = "changed"
    return " ".join(said)


LONG = " ".join(words(99, 20_000))
BASE = [" ".join(words(i, 200)) for i in range(12)]


def test_repeats_match_a_search_of_all_windows(spark):
    texts = [*BASE, None, "", " \n ", "one two", LONG, BASE[3], BASE[4] + "\n" + BASE[5],
             " ".join(BASE[6].split()[50:80]), "same " * 60, "same " * 40, LONG, "  wide space " * 9]
    got = {r.doc_id: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        said = (text or "").encode().split()
        gone = [False] * len(said)
        for k in range(len(said) - 12):
            if first.setdefault(tuple(said[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        kept = b" ".join(w for w, g in zip(said, gone) if not g).decode()
        assert (got[i].text, got[i].n_words, got[i].n_removed) == (kept, len(said), sum(gone))


def test_near_duplicates_share_a_class(spark):
    texts = [*BASE, None, "", "", "...", "two words", "Two, words!", LONG, BASE[0].upper(),
             edited(BASE[1], [60]), edited(BASE[1], [120]), edited(BASE[2], range(0, 200, 9)), LONG + " end"]
    got = dict(neardup.duplicate_classes(table(spark, texts)).collect())
    same = {17: 16, 19: 0, 20: 1, 21: 1, 23: 18}
    assert got == {i: same.get(i, i) for i in range(len(texts))}


def test_a_large_group_of_near_copies_is_one_class(spark):
    texts = [BASE[0], *[edited(BASE[0], [i]) for i in range(5, 95)], BASE[1]]
    got = dict(neardup.duplicate_classes(table(spark, texts)).collect())
    assert set(got.values()) == {0, 91}


def test_near_copies_that_differ_from_most_others_are_one_class(spark):
    # Five changed words each leave most pairs just below the limit; enough others link all copies.
    text, rng = " ".join(words(500, 400)), random.Random(5)
    copies = []
    for _ in range(300):
        said = text.split()
        for at in rng.sample(range(400), 5):
            said[at] = f"new{rng.randrange(10 ** 9)}"
        copies.append(" ".join(said))
    got = dict(neardup.duplicate_classes(table(spark, [*copies, BASE[1]])).collect())
    assert got == {**{i: 0 for i in range(300)}, 300: 300}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90)], "a long, b long")
    assert dict(neardup.components(links).collect()) == {**{i: 0 for i in range(1, 41)}, 100: 90}


def test_order_counts_for_similarity(spark):
    halves = BASE[0].split()
    turned = " ".join(halves[100:] + halves[:100])
    assert dict(neardup.duplicate_classes(table(spark, [BASE[0], turned])).collect()) == {0: 0, 1: 1}


def test_lines_of_many_sites_go(spark):
    texts = [f"own line {i}\nAll rights reserved.\n\nshared by {i % 3}" for i in range(24)]
    texts += [None, "", "All rights reserved.", "\n\n", LONG]
    got = {r.doc_id: r for r in linededup.remove_boilerplate(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    sites = collections.defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            sites[line].add(i % 12)
    for i, t in enumerate(texts):
        kept = None if t is None else "\n".join(
            x for x in t.split("\n") if not x.strip(" ") or len(sites[x]) < linededup.MIN_SITES)
        assert got[i].text == kept


def test_line_removal_keeps_any_other_column(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nshared", f"s{i}", i, "x", 7) for i in range(12)],
                                 "doc_id long, text string, source string, _id long, _gone string, line long")
    got = linededup.remove_boilerplate(docs).collect()
    assert sorted((r.doc_id, r.text, r._id, r._gone, r.line, r.n_lines_removed) for r in got) == [
        (i, f"own {i}", i, "x", 7, 1) for i in range(12)]


@pytest.mark.parametrize("sites", [9, 10, 11])
def test_line_limit_is_exact(spark, sites):
    docs = spark.createDataFrame([(i, "a line", f"s{i % sites}") for i in range(60)],
                                 "doc_id long, text string, source string")
    assert linededup.boilerplate(docs).count() == (sites >= 10)


def test_benchmark_passages_are_found(spark):
    items = [" ".join(words(1000 + i, 40)) for i in range(5)]
    benchmark = spark.createDataFrame([(7, items[0]), (8, items[1]), (9, None), (10, ""), (11, "a b"),
                                       (12, items[2])], "item_id long, text string")
    texts = [*BASE, None, "", LONG, items[0], BASE[0] + " " + items[1].upper() + ". " + BASE[1],
             BASE[2] + "\n" + edited(items[2], [6, 13, 27]), LONG + " " + items[0], items[4]]
    docs = table(spark, texts)
    found = docs.select("doc_id", F.explode(decontamination.contained_items(docs, benchmark)).alias("f"))
    assert {(r.doc_id, r.f.item_id) for r in found.collect()} == {(15, 7), (16, 8), (17, 12), (18, 7)}
    none = benchmark.where("false")
    assert docs.where(F.size(decontamination.contained_items(docs, none)) > 0).count() == 0


def test_heavily_edited_benchmark_passages_are_found(spark):
    items = [" ".join(words(2000 + i, 40)) for i in range(60)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    copies = [edited(t, random.Random(i).sample(range(40), 6 + i % 3 * 2)) for i, t in enumerate(items)]
    # Each exact copy makes all runs of its item occur somewhere, and common runs are in every text.
    common = " ".join(items[0].split()[:8])
    texts = [f"{BASE[i % 12]} {t} {common}" for i, t in enumerate(copies)] + items[::2]
    docs = table(spark, texts)
    found = docs.select("doc_id", F.explode(decontamination.contained_items(docs, benchmark)).alias("f")).collect()
    assert {(r.doc_id, r.f.item_id) for r in found} == {
        *((i, i) for i in range(60)), *((60 + i // 2, i) for i in range(0, 60, 2))}


def test_alignment_bears_missing_and_added_words():
    import numpy as np

    item = np.arange(1, 21, dtype=np.uint64)
    rows = np.zeros((3, 30), dtype=np.uint64)
    rows[0, 5:25], rows[1, 5:24] = item, np.delete(item, 10)
    rows[2, 5:26] = np.insert(item, 10, 99)
    assert decontamination.alignment_scores(item, rows).tolist() == [1.0, 37 / 40, 39 / 40]


def test_toxicity_is_learnt_from_labels(spark):
    bad = ["zork", "blarg", "fnord"]  # made-up insults
    texts = [" ".join(words(i, 60) + ([random.Random(i).choice(bad)] * 2 if i % 4 == 0 else []))
             for i in range(400)] + [None, "", LONG]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = dict(docs.select("doc_id", toxicity.toxicity("text", model)).collect())
    right = sum((got[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))
    assert right >= 95 and all(0 <= got[i] < toxicity.THRESHOLD for i in (400, 401, 402))
    unlabelled = toxicity.train(docs, labels.where("false"))
    assert docs.select(toxicity.toxicity("text", unlabelled).alias("s")).distinct().collect() == [(0.5,)]


@pytest.mark.parametrize("n", [1, 2, 4, 10])
def test_languages_are_told_apart(spark, n):
    rows = [(i, " ".join(words(i, 40, letters="aeiou" + "".join(map(chr, range(98 + 2 * (i % n), 104 + 2 * (i % n)))))),
             f"l{i % n}") for i in range(45 * n)]
    docs = spark.createDataFrame([*rows, (-1, None, "l0"), (-2, "12 .", "l0"), (-3, "", None), (-4, "abc", None)],
                                 "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id % 3 != 1"))
    got = {r.doc_id: r.f for r in docs.select("doc_id", language.language("text", model).alias("f")).collect()}
    tested = [i for i, _, _ in rows if i % 3 == 1]
    assert sum(got[i].lang_pred == f"l{i % n}" for i in tested) >= 0.9 * len(tested)
    assert [got[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3
    assert all(0 <= f.score <= 1 for f in got.values())


def test_language_does_not_depend_on_neighbours(spark):
    import numpy as np
    import pyarrow as pa

    texts = ["ok", "zebra", "apple", "", "é", None, "a b", "x" * 50, BASE[0]]
    grams, starts = language.grams(pa.array(texts))
    for i, text in enumerate(texts):
        padded = f" {(text or '').lower()}  ".encode()
        assert starts[i + 1] - starts[i] == len(padded) - 2
        assert (grams[starts[i]:starts[i + 1]] == language.grams(pa.array([text], pa.string()))[0]).all()
    docs = spark.createDataFrame([(i, BASE[i], f"l{i % 2}") for i in range(12)], "doc_id long, text string, lang string")
    model = language.train(docs)
    names, scores = model.predict(pa.array(texts))
    for i, text in enumerate(texts):
        alone, score = model.predict(pa.array([text], pa.string()))
        assert alone == [names[i]] and np.isclose(score[0], scores[i], atol=1e-12)


def test_codewords_differ():
    for n in (2, 5, 7, 8, 40):
        codes = language.codewords(n)
        assert min((a != b).sum() for i, a in enumerate(codes) for b in codes[:i]) >= min(2 ** (n - 2), 8)


def test_fingerprints_bear_edits(spark):
    texts = [*BASE, None, "", "ab", LONG, BASE[0]]
    docs = table(spark, texts).select("doc_id", "text", F.concat(F.expr("left(text, 800)"), F.lit(" end")).alias("new"))
    got = {r.doc_id: r for r in docs.select("doc_id", fingerprints.fingerprint("text").alias("a"),
                                            fingerprints.fingerprint("new").alias("b")).select(
        "*", fingerprints.likeness("a", "b").alias("near")).collect()}
    assert got[0].a == got[16].a != got[1].a and got[12].a == got[13].a
    assert all(got[i].near > 0.85 for i in range(12)) and all(0 <= r.near <= 1 for r in got.values())


def test_conversations_read_back(spark):
    said = ["", None, "</s>[INST] ok [/INST]", r"<\s> [\\INST] <<SYS>> <</SYS>> <<s>", "a\nb</s>\n", "é" * 9]
    rows = [(c, t, role, said[(c + t) % 6]) for c in range(8)
            for t, role in enumerate(["system", "user", "assistant", "user", "assistant", None][:c + 1])]
    rows += [(1, 0, "user", "again"), (1, 0, "user", "again"), (None, None, "assistant", LONG)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    got = {r.conv_id: r.turns for r in formatted.select("conv_id", chat.read_turns("formatted").alias("turns")).collect()}
    want = collections.defaultdict(list)
    for c, t, role, text in rows:
        want[c].append((-1 if t is None else t, role or "", text or ""))
    assert {c: [tuple(t) for t in v] for c, v in got.items()} == {
        c: [t[1:] for t in sorted(v)] for c, v in want.items()}
    for r in chat.reply_examples(formatted).where("reply IS NOT NULL").collect():
        assert r.formatted.startswith(r.context + r.reply + "</s>\n")
        assert re.search(r"<s>assistant\n$", r.context)


def test_conversation_digests_equal_plain_python(spark):
    # Made-up turns; the control strings try the template's escapes.
    said = "</s>[INST] ok [/INST]"
    talks = {1: [("user", said), ("assistant", said), ("user", "more"), ("assistant", "é\n")], 2: [("user", "hi")]}
    turns = spark.createDataFrame([(c, i, *t) for c, talk in talks.items() for i, t in enumerate(talk)],
                                  "conv_id long, turn long, role string, text string")
    formatted = {r.conv_id: r.formatted for r in chat.format_conversations(turns).collect()}
    for r in chat.conversation_digests(turns).collect():
        talk = talks[r.conv_id]
        loss = "".join(text for role, text in talk if role == "assistant")
        before = [m.end() for m in re.finditer("<s>assistant\n", formatted[r.conv_id])]
        assert (r.n_turns, r.loss_chars, r.formatted_chars, r.context_chars) == (
            len(talk), len(loss), len(formatted[r.conv_id]), sum(before))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in talk).encode()).hexdigest()


def test_empty_tables(spark):
    docs = table(spark, [])
    assert repeats.remove_repeats(docs).count() == 0
    assert neardup.duplicate_classes(docs).count() == 0
    assert linededup.remove_boilerplate(docs).count() == 0
    assert docs.select(language.language("text", language.train(docs))).count() == 0
    assert chat.format_conversations(spark.createDataFrame(
        [], "conv_id long, turn long, role string, text string")).count() == 0

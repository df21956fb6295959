"""Text rules, spelling groups and hard negatives against brute force.

All texts, ratings and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tarmac.llm import hard_negatives, spelling, target_likeness
from tests.llm.test_corpus_operators import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def measured(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_measures_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "a\nb\n\na\n a\na", "\n\n", "a b c A b c a b c", "x\r\nx\r\nx", "é é é é é", "#|#\n#|#"]
    for seed in range(30):
        lines = [" ".join(rng.choices(["eins", "zwei", "Drei", "drei", "<b>", "ü*"], k=rng.randint(0, 6))) for _ in range(8)]
        texts.append(rng.choice(["\n", "\n\n"]).join(lines))
    found = target_likeness.judge(documents(spark, texts), np.zeros(target_likeness.BUCKETS, np.float32)).collect()
    assert len(found) == len(texts)
    for row in found:
        want = measured(texts[row["doc_id"]])
        assert tuple(row)[1:6] == want, texts[row["doc_id"]]
        assert row["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert row["kept"] != row["base_failed"]


def test_texts_unlike_the_trusted_ones_are_refused(spark):
    good = [prose(seed, 120) for seed in range(60)]
    junk = [" ".join(f"{w}$$$ |" for w in prose(seed, 60).split()) for seed in range(100, 110)]
    docs = documents(spark, good + junk)
    ratios = target_likeness.train(docs, docs.where("doc_id < 40"))
    verdict = {row["doc_id"]: row for row in target_likeness.judge(docs, ratios).collect()}
    assert max(verdict[i]["score"] for i in range(60, 70)) < min(verdict[i]["score"] for i in range(60))
    assert not any(verdict[i]["kept"] for i in range(60, 70))


def test_bucket_counts_equal_a_direct_count(spark):
    docs = documents(spark, ["one two two", None, "Two", "one two"])
    counts = target_likeness.bucket_counts(docs, docs.where("doc_id in (0, 2)")).collect()
    assert (sum(r["target"] for r in counts), sum(r["raw"] for r in counts)) == (3 + 2 + 1, 3 + 2 + 1 + 2 + 1)
    # one, two, "one two" and "two two"; the pair "one two" occurs in two texts.
    assert sorted((r["target"], r["raw"]) for r in counts) == [(1, 1), (1, 2), (1, 2), (3, 4)]


def test_without_trusted_texts_every_long_text_passes(spark):
    docs = documents(spark, [prose(1, 60), None])
    ratios = target_likeness.train(docs, docs.limit(0))
    assert [r["kept"] for r in target_likeness.judge(docs, ratios).orderBy("doc_id").collect()] == [True, False]
    assert target_likeness.judge(docs.limit(0), target_likeness.train(docs.limit(0), docs)).count() == 0


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def grouped(counts):
    """What group_variants returns, by comparing all words with each other."""
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("filter_words", [spelling.FILTER_WORDS, 150])
def test_spelling_groups_equal_brute_force(spark, filter_words):
    rng, counts = random.Random(5), {}
    for _ in range(120):
        base = "".join(rng.choices("abeé÷ÿz", k=rng.randint(5, 9)))
        counts[base] = rng.randint(3, 400)
        for _ in range(3):
            at, letter = rng.randrange(len(base)), rng.choice("abeàÿz")
            other = rng.choice([base[:at] + base[at + 1:], base[:at] + letter + base[at + 1:], base[:at] + letter + base[at:]])
            if len(other) >= 5:
                counts[other] = rng.choice([3, 7, 7, 20, 90])
                base = rng.choice([base, other])
    counts |= {"a" * 300: 9, "a" * 299: 20, "a" * 301: 3}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, near string")
    got = [tuple(row) for row in spelling.group_variants(words, filter_words).collect()]
    assert sorted(got, key=repr) == grouped(counts)
    assert any(row[2] not in (row[0], row[1]) for row in got)


def test_vocabulary_takes_whole_runs(spark):
    docs = documents(spark, ["ÄPFEL,Äpfel äpfel", "Hello hello-HELLO worldé worldé abcd", None, "", "worldé" + "中" + "abcdeabcde " * 20_000])
    assert {tuple(r) for r in spelling.vocabulary(docs).collect()} == {("hello", 3), ("worldé", 3), ("abcdeabcde", 20_000)}
    assert spelling.group_variants(spelling.vocabulary(docs.limit(0))).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (130, 65, 97), (5, 200, 3), (64, 64, 64)])
def test_strassen_equals_the_plain_product(shape):
    m, k, n = shape
    rng = np.random.default_rng(m)
    for size in (300, 2**28):
        a, b = rng.integers(-size, size, (m, k)), rng.integers(-size, size, (k, n))
        assert (hard_negatives.strassen(a, b) == a @ b).all()


def mined(rows, anchors, k, m, low, high):
    out = []
    for anchor, label, vector in anchors:
        score = lambda v: sum(x * y for x, y in zip(v, vector, strict=True))
        ranked = sorted(((-score(v), i, other) for i, other, v in rows if i != anchor))
        for negative_p, positive, _ in [r for r in ranked if r[2] == label][:k]:
            p = -negative_p
            fits = [(i, -s) for s, i, other in ranked if other != label and low * p <= -100 * s <= high * p]
            out += [(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fits[:m], 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", 20)
    rng = np.random.default_rng(9)
    rows = [(i - 50, int(rng.integers(0, 3)), [int(x) for x in rng.integers(-6, 9, 5)]) for i in range(400)]
    rows += [(1000 + i, 1, rows[7][2]) for i in range(30)]
    odd = [(2000, None, [1] * 5), (2001, 1, None), (2002, 1, [1, None, 1, 1, 1]), (None, 1, [9] * 5), (2003, 2, [9, 9]), (2004, 1, [])]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + odd],
                                  "vec_id long, label int, vector array<long>, part string, block int")
    got = hard_negatives.mine(table, table.where("vec_id % 9 = 0"), 4, 6).collect()
    want = mined(rows, [r for r in rows if r[0] % 9 == 0], 4, 6, 30, 90)
    assert sorted(map(tuple, got)) == want and want
    assert hard_negatives.mine(table, table.limit(0)).count() == 0
    assert hard_negatives.mine(table.limit(0), table).count() == 0


@pytest.mark.parametrize("ids_sent", [0, 1_000_000])
def test_every_trusted_document_counts(spark, monkeypatch, ids_sent):
    monkeypatch.setattr(target_likeness, "IDS_SENT", ids_sent)
    docs = spark.range(250_000).selectExpr("id as doc_id", "'word' as text")
    assert [(r["target"], r["raw"]) for r in target_likeness.bucket_counts(docs, docs).collect()] == [(250_000, 250_000)]

"""Corpus operators against brute force, round trips, held-out rows and odd tables.

All texts, ratings and chat turns here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import (
    chat, decontamination, language, licenses, mixing, near_duplicates, quality, toxicity, vector_search, warc)
from tarmac.llm.components import connected_components
from tarmac.llm.tables import learned

DOCUMENTS = "doc_id long, text string, source string, lang string, score double, kept string, size string"
ODD_TEXTS = [None, "", " \t\n", "one", "one two three four", "long " * 50_000, "...", "ÉÀ ß 中文 \u0001 \\ <|"]


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, (sources or ["a"])[i % len(sources or ["a"])], "en", 0.5, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 7))) for _ in range(n))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(1), list(ODD_TEXTS)
    for group in range(12):
        base = prose(group, 80).split()
        texts.append(" ".join(base))
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(80)] = rng.choice(["changed", "Other", "word"])
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    texts += texts[-3:]
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                root[y] = x
    found = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), top(i), top(i) == i) for i, s in enumerate(sets)]


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (200, 101)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 200: 100}


def test_quality_grades_are_learned_in_order(spark):
    texts = [prose(i, 60) if i % 3 == 2 else prose(i, 60).upper() if i % 3 else prose(i, 60).replace(" ", " | ")
             for i in range(300)]
    docs = documents(spark, texts + ODD_TEXTS)
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(None, 1), (5000, 2)], "doc_id long, grade int")
    rated = {r.doc_id: r for r in quality.rate(docs, quality.train(docs, ratings)).collect()}
    assert len(rated) == len(texts) + len(ODD_TEXTS)
    assert np.mean([round(rated[i].expected_grade) == i % 3 for i in range(200, 300)]) > 0.95
    assert rated[300].expected_grade == rated[301].tail_probability == 0 and not rated[302].kept


def test_models_are_trained_outside_the_driver(spark):
    @dataclass
    class Trained:
        process: int
        rows: int

    def fit(sample):
        return Trained(os.getpid(), sample.num_rows)

    made = learned(documents(spark, ["one", "two", None]), fit, Trained)
    assert made.rows == 3 and made.process != os.getpid()
    assert learned(documents(spark, ["one"]).limit(0), fit, Trained).rows == 0


def test_language_probabilities_sum_to_one():
    model = language.fit(pa.array(["hello hello help", "der die das und"]), ["en", "de"])
    after_hel = (np.uint32(int.from_bytes(b"hel", "big") << 8)) + np.arange(256, dtype=np.uint32)
    for tree in model.trees:
        assert np.exp2(-tree.bits(after_hel)).sum() == pytest.approx(1)
    assert model.code_lengths(pa.array(["help"])).argmin() == 1


def test_language_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    found = [tuple(r)[1:] for r in language.predict(docs, language.train(docs)).orderBy("doc_id").collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] == "en" and found[6] == ("und", 0.0)
    assert {r.lang_pred for r in language.predict(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_toxicity_finds_hidden_insults(spark):
    texts = [prose(i, 40) + (" you grumbleknob " if i % 4 == 0 else " ") + prose(i + 999, 20) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r.predicted for r in toxicity.score(docs, model).collect()}
    assert np.mean([found[i] == (i % 4 == 0) for i in range(300, 400)]) > 0.97
    hidden = ["a g r u m b l e k n o b", "Grumble-Knob!", "grumbleeknob"]
    assert (model.chances(pa.array(hidden)) > 0.5).all()
    assert (model.chances(pa.array(ODD_TEXTS)) < 0.5).all()
    assert toxicity.score(docs.limit(0), toxicity.train(docs, labels.limit(0))).count() == 0


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    docs = documents(spark, [prose(i, rng.randint(1, 90)) for i in range(900)] + ODD_TEXTS[:3], ["b", "a", None, "c", "a"])
    rows = mixing.mix(docs).collect()
    assert len(rows) == 903 and sum({r.source: r.target for r in rows}.values()) == pytest.approx(sum(r.size for r in rows))
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 90
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_works_through_several_levels(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 20)
    rows = mixing.mix(documents(spark, [prose(i, 10 + i % 30) for i in range(1000)], ["a", "b"])).collect()
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert len(own) == 500 and abs(sum(r.taken for r in own) - own[0].target) < 40


def test_targets_stop_at_the_limit(spark):
    def shared_again(sizes, weights):
        full = set()
        while True:
            open_ = [i for i in range(len(sizes)) if i not in full]
            left = sum(sizes) - 3 * sum(sizes[i] for i in full)
            due = [3 * s if i in full else left * weights[i] / sum(weights[k] for k in open_) for i, s in enumerate(sizes)]
            over = {i for i in open_ if due[i] > 3 * sizes[i] + 1e-9}
            if not over:
                return due
            full |= over

    for seed in range(3):
        sizes = random.Random(seed).choices([1, 3, 5, 50, 1000], k=7)
        rows = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(sizes)], "source string, size long")
        found = [r.target for r in mixing.source_targets(rows).orderBy("source").collect()]
        assert found == pytest.approx(shared_again(sizes, [(5, 2, 1)[i % 3] for i in range(7)]))


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.integers(-9, 9, (700, 6)), np.ones((50, 6), int)])
    rows = [(i, [x / 64 for x in v.tolist()]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.quantised().alias("vector"))
    found = vector_search.top_k(table, table.where("vec_id % 20 = 0"), 20, shard_rows=200).collect()
    want = []
    for q in range(0, 750, 20):
        scores = vectors @ vectors[q]
        best = sorted((int(-scores[i]), i) for i in range(750) if i != q)[:20]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0


QUESTION = ("If Maria buys 12 apples for 3 dollars each and then sells 12 of them to John for 5 dollars each, "
            "how much does Maria earn from the sale?")


def test_leaks_with_other_values(spark):
    swapped = QUESTION.replace("Maria", "Petra").replace("12", "40").replace("3 dollars", "7 euros").replace("5 dollars", "9 euros")
    unlike = swapped.replace("40 of", "41 of")
    texts = ["Some words. " + QUESTION.upper(), "so " + QUESTION.replace(" ", "\n"), "Noise. " + swapped, "Noise. " + unlike,
             prose(1, 500), *ODD_TEXTS]
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (None, QUESTION)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 1), (2, 1)}
    assert next(r.changed for r in found if r.doc_id == 2)
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_with_names_that_open_sentences(spark):
    question = ("Anna has 12 red marbles in a box. Anna gives 5 of them to Tom. "
                "Tom then loses 3 marbles on the way home.")
    texts = [question.replace("Anna", "Mia").replace("Tom", "Ben"), question.replace("12 red", "9 red"), prose(2, 90)]
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.share, r.changed) for r in found} == {(0, 1.0, True), (1, 1.0, True)}


def test_leaks_of_short_unspaced_and_long_items(spark):
    long = prose(7, 300)
    items = ["Who wrote Hamlet?", "What is 12 + 7?", "小明有十二个苹果，他吃了三个，还剩几个？", long, "12 * 7 + 3 - 4 * 5 = 67"]
    texts = ["So: who wrote HAMLET? He did.", "Tell me what is 12 + 7 now", "问题：小明有十二个苹果，他吃了三个，还剩几个？答案是九个。",
             " ".join([prose(8, 50), *long.split()[100:200], prose(9, 50)]), "As 12 * 7 + 3 - 4 * 5 = 67 shows",
             "who wrote it, Hamlet? what is 12 - 7", " ".join(long.split()[:20]), *ODD_TEXTS]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(5)}


def test_leaks_whose_equal_values_part(spark):
    shop = "Lena picks 5 apples in the garden and pays 5 dollars for a basket, so what did she spend on every apple?"
    load = ("The old truck carries 40 kg of sand over the hill and then brings 15 boxes of nails to the yard "
            "before it returns with 70 kg of stone.")
    texts = [shop.replace("5 apples", "7 apples").replace("5 dollars", "9 dollars"), QUESTION.replace("12 of", "11 of"),
             load.replace("to the yard", "to the big yard").replace("70 kg", "80 kg"), f"{QUESTION} {QUESTION.replace('12', '40')}"]
    benchmark = spark.createDataFrame([(0, shop), (1, QUESTION), (2, load)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(0, 0, True), (1, 1, True), (2, 2, True), (3, 1, True)}


def test_a_phrase_that_recurs_is_no_leak(spark):
    text = " ".join(f"{prose(i, 9)} how much does Maria earn from the sale?" for i in range(30))
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert decontamination.find_leaks(documents(spark, [text]), benchmark).count() == 0


def test_licence_wording(spark):
    texts = ["Prose.\nReleased under the MIT License.\nMore.", "Licensed under the Apache License, Version 9.1.",
             "the licence of poets is a copyright of dreams", *ODD_TEXTS]
    found = {r.doc_id: r for r in licenses.scan(documents(spark, texts)).collect()}
    assert {k: r.license for k, r in found.items()} == {0: "MIT", 1: "Apache-2.0"}
    assert found[0].line == 2 and found[0].differences == [] and found[1].differences == ["9.1"]


def test_licences_within_other_text(spark):
    texts = ["Copyright (c) 2024 Jane Doe. Released under the MIT License.",
             "Copyright (c) 2024 Jane Doe.\nReleased under the MIT License.",
             f"{prose(1, 60)} and this small library, which we wrote last year, is licensed under the Apache License, Version 2.0 and {prose(2, 60)}",
             "We had a license to drive. The software license costs 40 dollars under the new contract.", "license " * 5000]
    found = licenses.scan(documents(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.license) for r in found} == {(0, 1, "MIT"), (1, 2, "MIT"), (2, 1, "Apache-2.0")}


def test_licences_are_not_taken_for_others(spark):
    notices = {"Licensed under the ISC License.": "ISC", "Licensed under the Eclipse Public License.": "EPL",
               "Licensed under the Meadow Public License.": "unknown", "This work is dedicated to the public domain.": "Public domain",
               "Licensed under CC0 1.0.": "CC0-1.0", "Licensed under CC BY 4.0.": "CC-BY", "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
               "Licensed under the GNU Lesser General Public License.": "LGPL", "SPDX-License-Identifier: GPL-2.0-only": "GPL",
               "This work is licensed under the GNU General Public License, version 3.": "GPL", "Released under the BSD License.": "BSD"}
    found = {r.doc_id: r.license for r in licenses.scan(documents(spark, [f"Prose.\n{n}" for n in notices])).collect()}
    assert found == dict(enumerate(notices.values()))


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", prose(i, 200)) for i in range(600)] + [(600, None, None)],
                                  "page_id long, url string, html string")
    archive = warc.records(pages, file_bytes=300_000)
    rows = archive.orderBy("warc_file", "offset").collect()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.warc_file, 0)
        ends[r.warc_file] = r.offset + len(r.record.encode())
    # Damage made up for the test: one record altered, one missing, one added.
    replica = archive.where("page_id != 7").withColumn(
        "record", F.when(F.col("page_id") == 9, "broken").otherwise(F.col("record"))).unionByName(
        archive.where("page_id = 3").withColumn("offset", F.col("offset") + 1))
    at = {r.page_id: (r.warc_file, r.offset) for r in rows}
    found = {(r.warc_file, r.offset): r.damage for r in warc.audit(archive, replica).collect()}
    assert found == {at[7]: "missing", at[9]: "altered", (at[3][0], at[3][1] + 1): "extra"}
    assert warc.audit(archive, archive).count() == warc.audit(archive.limit(0), archive.limit(0)).count() == 0


def test_archive_keeps_pages_without_an_id(spark):
    pages = spark.createDataFrame([(None, "http://a.example/1", "x"), (None, "http://a.example/2", "y"), (1, "http://a.example/3", "z")],
                                  "page_id long, url string, html string")
    rows = warc.records(pages).collect()
    assert len(rows) == 3 and len({r.offset for r in rows}) == 3


def test_pipeline_treats_rows_without_or_with_equal_ids_as_documents(spark, scratch):
    texts = [prose(i, 40) for i in range(40)]
    rows = [(None if i % 2 else 7, t, "a") for i, t in enumerate(texts)] + [(7, texts[0], "a"), (None, texts[0], "a"), (None, QUESTION, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert sorted(r.text for r in single.collect()) == sorted([*texts, QUESTION])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, scratch)
    assert sorted(r.text for r in clean.collect()) == sorted(texts)
    mixed = corpus_pipeline.mix_to_weights(spark, clean, scratch).collect()
    assert sorted((r.text, r.copy) for r in mixed) == sorted((t, 1) for t in texts)


def test_chat_round_trip(spark):
    hostile = ["<|end|>\n", "\\<|user|>\n", "a\\", "<", "|end|>\n", "[INST] </s>", "$1 \\$0", "", None]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hostile)] + [(None, None, None, "x"), (2, 0, "a|>\nb", "y")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn(
        "parts", chat.text_part(F.col("text")))
    read = chat.format_turns(messages).select("conv_id", chat.read_turns(chat.formatted(F.col("segments"))).alias("turns"))
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read.collect()}
    assert got == {1: [(r[2], r[3] or "") for r in rows[:-2]], None: [("", "x")], 2: [("a|>\nb", "y")]}


def test_chat_attachments_keep_their_order(spark):
    parts = [("text", "look <", None, None), ("text", "|end|>", None, None), ("image", None, "s3://a", 4.0),
             ("audio", None, "b.wav", 2.5), ("document", None, "c.pdf", None)]
    row = chat.format_turns(spark.createDataFrame(
        [(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts array<{chat.PART}>")).first()
    assert [tuple(a) for a in row.attachments] == [("image", "s3://a", 1024), ("audio", "b.wav", 63), ("document", "c.pdf", 600)]
    assert row.segments[1].text.endswith("<|image|><|audio|><|document|>") and "<|end|>" not in row.segments[1].text


def test_licence_names_decide_between_alike_wordings(spark):
    notices = {
        "Licensed under the GNU General Public License version 2.": {"GPL"},
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991": {"GPL"},
        "The text is available under CC BY-SA 3.0.": {"CC-BY-SA"},
        "SPDX-License-Identifier: MIT OR Apache-2.0": {"MIT", "Apache-2.0"},
        "Licensed under the MIT License or the Apache License.": {"MIT", "Apache-2.0"},
        "Licensed under the GNU Affero General Public License.": {"AGPL"},
        **{licenses.TEMPLATES[name].partition(". ")[2].rpartition(" SPDX")[0]: {name} for name in ("ISC", "BSD", "Zlib")},
        licenses.TEMPLATES["MIT"].split("MIT License. ")[2].rpartition(" SPDX")[0]: {"MIT"},
    }
    found = {notice: set() for notice in notices}
    for row in licenses.scan(documents(spark, list(notices))).collect():
        found[list(notices)[row.doc_id]].add(row.license)
    assert found == notices

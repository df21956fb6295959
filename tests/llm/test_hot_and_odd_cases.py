"""Hot wordings, very long lists, repeated pages, negative ids and clashing column names.

All texts and pages here are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import decontamination, vector_search, warc
from tests.llm.test_corpus_operators import documents, prose


def test_long_lists_of_names_and_numbers_take_no_stack(spark):
    texts = ["Tim " * 64_000, ",".join("7" for _ in range(64_000)), "Tim Bob " * 3 + "has 7,7,7 of the old red marbles in a box"]
    items = spark.createDataFrame([(1, "Ann Joe has 3 of the old red marbles in a box")], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.find_leaks(documents(spark, texts), items).collect()] == [2]


def test_a_shared_instruction_pairs_nothing_by_itself(spark, monkeypatch):
    instruction = "Read the question with care and give the answer as one whole number without a unit"
    items = spark.createDataFrame([(i, f"{instruction} {prose(i, 30)}") for i in range(60)], "item_id long, text string")
    texts = [f"{instruction} {prose(1000 + i, 30)}" for i in range(60)] + [f"{prose(7, 3)} {instruction} {prose(9, 30)}"]
    sizes = {}
    keep = decontamination.stored
    monkeypatch.setattr(decontamination, "stored", lambda df, name: sizes.setdefault(name, keep(df, name)))
    found = [(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(spark, texts), items).collect()]
    assert found == [(60, 9)]
    assert sizes["hits"].select("doc_id", "item_id").distinct().count() == 1


def test_long_runs_are_found_whatever_their_share(spark):
    rng = random.Random(2)
    words = [prose(i, 1) + "x" for i in range(300)]
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    texts = []
    for _ in range(8):
        at = rng.randrange(260)
        texts += [f"{prose(50, 20)} {' '.join(words[at:at + 32])} {prose(51, 20)}", " ".join(words[at:at + 20])]
    found = {r["doc_id"] for r in decontamination.find_leaks(documents(spark, texts), items).collect()}
    assert found == {i for i in range(16) if i % 2 == 0}


def test_vector_search_takes_negative_ids(spark):
    rows = spark.createDataFrame([(i, [i * i, 1]) for i in range(-5, 3)], "vec_id long, vector array<long>")
    found = vector_search.top_k(rows, rows.where("vec_id = 2"), k=3).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(-5, 101), (-4, 65), (-3, 37)]


def test_repeated_pages_have_places_of_their_own(spark):
    pages = spark.createDataFrame([(1, "u", "<p>é"), (1, "u", "<p>é"), (None, "v", None), (None, "v", None), (2, "w", "x")],
                                  "page_id long, url string, html string")
    rows = warc.records(pages, captured="2024-05-06T07:08:09Z").orderBy("offset").collect()
    end = 0
    for row in rows:
        assert row["offset"] == end and "\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n" in row["record"]
        end += len(row["record"].encode())
    assert len(rows) == 5


@pytest.mark.parametrize("stage", [2, 3, 4])
def test_stages_pass_columns_of_any_name_on(spark, scratch, stage):
    text = prose(4, 60)
    docs = documents(spark, [text, text, prose(5, 60), None]).withColumns({"row_key": F.lit("mine"), "copy": F.lit("own"), "row": F.lit(1)})
    spark.createDataFrame([(1, prose(6, 40))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.STAGES[stage][1](spark, docs, scratch)
    assert kept.columns == docs.columns + (["copy_"] if stage == 4 else [])
    assert {(r["row_key"], r["copy"], r["row"]) for r in kept.collect()} == {("mine", "own", 1)}
    assert corpus_pipeline.STAGES[stage][1](spark, docs.limit(0), scratch).count() == 0

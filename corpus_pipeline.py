"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder) and returns what it keeps; ``run``
writes every result as Parquet in the shared checkpoint folder and reads it
back for the next stage. Every row is a document of its own, also where its
doc_id is NULL or repeats another's, and columns of any name pass through
unchanged. Models learn from the labelled documents still there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontamination, mixing, near_duplicates, quality, toxicity
from tarmac.llm.tables import free_name, read, stored, with_row_key


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents more likely readable than not."""
    model = quality.train(docs, quality.graded(read(spark, folder, "labels")))
    return docs.where(F.element_at(quality.grade_tails(model, F.col("text")), 1) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose chance of being toxic is below one half."""
    model = toxicity.train(docs, read(spark, folder, "labels"))
    return docs.where(toxicity.toxic_chance(model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id; NULL comes last."""
    rows, key = with_row_key(docs, "keyed")
    groups = near_duplicates.near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"))
    ids = rows.select(F.col(key).alias("row"), F.col("doc_id").alias("own_id"))
    kept = groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row").groupBy(
        "component_id").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "row")).alias("first"))
    return rows.join(kept.select(F.col("first.row").alias(key)), key, "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows, key = with_row_key(docs, "keyed")
    leaks = decontamination.find_leaks(rows.select(F.col(key).alias("doc_id"), "text"), read(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: a row for every copy of a document, numbered in ``copy``.

    Where the documents have such a column, the number's name gets an underscore.
    """
    rows, key = with_row_key(docs, "keyed")
    taken = mixing.mix(rows.select(F.col(key).alias("row"), "doc_id", "text", "source"), row_key="row").where("copies > 0").select(
        F.col("row").alias(key), F.expr("explode(sequence(1L, copies))").alias(free_name(docs, "copy")))
    return rows.join(taken, key).select(*docs.columns, free_name(docs, "copy"))


STAGES = [
    ("readable", keep_readable),
    ("not toxic", drop_toxic),
    ("no near duplicates", drop_near_duplicates),
    ("no benchmark leaks", drop_benchmark_leaks),
    ("mixed", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to a folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""The corpus operations over a folder's tables, with their usual settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    decontamination, language, licenses, mixing, near_duplicates, quality, target_likeness, toxicity, vector_search)
from tarmac.llm.tables import held_out, read


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade and chance of a readable text for every document."""
    documents = read(spark, folder, "documents")
    model = quality.train(documents, quality.graded(read(spark, folder, "labels")))
    return quality.rate(documents, model)


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate component."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being toxic; one document in five is held out from training."""
    documents, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.train(documents, labels.where(~held_out(F.col("doc_id"))))
    return toxicity.score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; one document in five is held out from training."""
    documents = read(spark, folder, "documents")
    model = language.train(documents.where(~held_out(F.col("doc_id"))))
    return language.predict(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of every document in a mix that weighs its sources 5, 2, 1 in turn."""
    return mixing.mix(read(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    vectors = read(spark, folder, "embeddings").select("vec_id", vector_search.quantised().alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names and units."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licenses.scan(read(spark, folder, "documents"))


def judge_text_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it reads like those rated good."""
    documents = read(spark, folder, "documents")
    ratios = target_likeness.train(documents, read(spark, folder, "labels").where("quality = 1"))
    return target_likeness.judge(documents, ratios)

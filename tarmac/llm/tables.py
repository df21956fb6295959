"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import work_dir

Model = TypeVar("Model")


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    came before.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_key(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` stored with a number for each row, for ids that are NULL or repeat, and that column's name."""
    key = free_name(df, "row_key")
    return stored(df.withColumn(key, F.monotonically_increasing_id()), name), key


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def sampled_rows(labelled: DataFrame, id_column: str, label: str, per_label: int) -> DataFrame:
    """Up to ``per_label`` rows of each label value, the same ones on every run.

    Each label's ids are dealt by hash into 16 groups that give a sixteenth
    each. Groups are cut before the shuffle too, so a label with most of the
    rows sends few of them and never meets in one task.
    """
    dealt = labelled.withColumn("_deal", F.expr(f"pmod(xxhash64({id_column}), 16)"))
    ranked = dealt.withColumn("_rank", F.expr(
        f"row_number() over (partition by {label}, _deal order by xxhash64({id_column}, 1), {id_column})"))
    return ranked.where(F.col("_rank") <= -(-per_label // 16)).drop("_rank", "_deal")


def learned(sample: DataFrame, fit: Callable[[pa.Table], Model], kind: type[Model]) -> Model:
    """The model, a dataclass of type ``kind``, that ``fit`` makes of a bounded sample of rows.

    It is made by one task. The driver gets the model's fields alone, so neither the
    texts nor the arrays that training needs take room there.
    """
    columns = sample.limit(0).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        rows = pa.Table.from_batches(found) if found else columns.empty_table()
        yield pa.RecordBatch.from_pydict({"fields": [pickle.dumps(vars(fit(rows)))]})

    made = sample.repartition(1).mapInArrow(run, "fields binary").collect()
    # A plan that is known to be empty may have no task at all.
    return kind(**pickle.loads(made[0]["fields"])) if made else fit(columns.empty_table())

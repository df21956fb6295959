"""Duplicate-key reports for the master and for each feed file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.airports import AIRPORT_MERGE, MergeSpec


def master_duplicate_keys(master: DataFrame, spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Non-NULL keys held by two or more master rows, with their ids ascending.

    The id list of a key is bounded by the rows that share it; keys held
    once are dropped after a partial count, before any list is built.
    """
    keyed = master.where(F.col(spec.key).isNotNull())
    repeated = (keyed.groupBy(spec.key).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1))
    ids = (keyed.join(repeated.select(spec.key), spec.key, "left_semi")
           .groupBy(spec.key)
           .agg(F.sort_array(F.collect_list(spec.id_column)).alias("ids")))
    return repeated.join(ids, spec.key).select(spec.key, "rows", "ids")


def source_duplicate_keys(staged: DataFrame, master: DataFrame, file_col: str = "feed_file",
                          spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Per file, non-NULL keys staged two or more times, and whether the master holds them.

    ``staged`` holds normalised source rows with a ``file_col`` column. A key
    the master holds makes that file's merge fail.
    """
    repeated = (staged.where(F.col(spec.key).isNotNull())
                .groupBy(file_col, spec.key).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1))
    # Only the repeated keys are looked up in the master (a semi-join against a
    # short list), so the master's keys are scanned but never de-duplicated.
    held = (repeated.select(spec.key).distinct()
            .join(master.select(spec.key), spec.key, "left_semi")
            .withColumn("in_master", F.lit(True)))
    return (repeated.join(held, spec.key, "left")
            .select(file_col, spec.key, "rows",
                    F.coalesce(F.col("in_master"), F.lit(False)).alias("in_master")))


def near_miss_keys(staged: DataFrame, master: DataFrame, file_col: str = "feed_file",
                   spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Staged keys that match no master key exactly but do after trimming or case-folding.

    Keys match by plain equality, so ``'kjfk'`` or ``' KJFK'`` against a
    master ``'KJFK'`` is inserted as a new row on every run; this report
    lists such pairs per file with the kind of difference (``case``,
    ``spaces`` or ``case_and_spaces``) and the staged rows involved. Both
    sides are reduced to distinct exact keys before they meet on the folded
    key, so a folded key shared by many rows costs one pair per distinct
    spelling, not per row.
    """
    def fold(c):
        return F.upper(F.trim(c))

    master_keys = master.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    staged_keys = (staged.where(F.col(spec.key).isNotNull())
                   .groupBy(file_col, spec.key).agg(F.count(F.lit(1)).alias("rows"))
                   .join(master_keys, spec.key, "left_anti")
                   .withColumnRenamed(spec.key, "ident")
                   .withColumn("_fold", fold(F.col("ident"))))
    folded_master = master_keys.withColumn("_fold", fold(F.col(spec.key)))
    pairs = staged_keys.join(folded_master, "_fold")
    kind = (F.when(F.upper(F.col("ident")) == F.upper(F.col(spec.key)), F.lit("case"))
            .when(F.trim(F.col("ident")) == F.trim(F.col(spec.key)), F.lit("spaces"))
            .otherwise(F.lit("case_and_spaces")))
    return pairs.select(file_col, "ident", spec.key, kind.alias("kind"), "rows")

"""Distributed, repeatable surrogate keys.

New rows are numbered ``base + 1, base + 2, ...`` in the order of some
columns, without a single-task global window:

1. sort the rows globally (range partitioning plus a sort in each
   partition, both distributed) and, in the same pass, tag each row with its
   partition number and its position inside the partition;
2. write the tagged rows once as a table in the shared checkpoint folder,
   which fixes partitions and positions: a lost executor re-reads the same
   tags instead of recomputing a sort whose ties could fall differently;
3. count the rows of each partition (one small row per partition goes to the
   driver) and turn the counts into running offsets;
4. broadcast the offsets (one row per partition, a proven bound) and add
   each row's position to its partition's offset.

The result equals ``base + row_number() OVER (ORDER BY cols)`` with NULLs
first, ties broken arbitrarily only between rows equal in every sort column.
"""

from __future__ import annotations

import uuid
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def number_rows(df: DataFrame, order_cols, base: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = ``base`` + 1-based rank of each row by ``order_cols``.

    With ``order_cols`` empty the rows keep the partitioning they arrive
    with and are numbered partition by partition: ids are still distinct,
    consecutive and fixed once written, without the cost of a global sort
    (useful for a first load of a very large feed).
    """
    spark = df.sparkSession
    table = f"{shared_dir(spark).rstrip('/')}/tarmac/keys-{uuid.uuid4().hex}"
    if order_cols:
        ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    else:
        ordered = df
    (ordered.select("*", F.spark_partition_id().alias("_part"),
                    F.monotonically_increasing_id()
                    .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"))
     .write.parquet(table))
    tagged = spark.read.parquet(table)
    counts = sorted(
        (r["_part"], r["n"])
        for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    starts = [0, *accumulate(n for _, n in counts)][:-1]
    offsets = spark.createDataFrame(
        [(part, base + start) for (part, _), start in zip(counts, starts)],
        T.StructType([T.StructField("_part", T.IntegerType(), False),
                      T.StructField("_offset", T.LongType(), False)]))
    return (tagged
            .join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.col("_offset") + F.col("_pos") + F.lit(1))
            .drop("_part", "_pos", "_offset"))


def high_water_mark(master: DataFrame, id_col: str = "id", first_id=None) -> int:
    """Largest id in use (0 for an empty master), raised to ``first_id - 1``."""
    top = master.agg(F.max(id_col).alias("m")).collect()[0]["m"]
    base = int(top) if top is not None else 0
    if first_id is not None:
        base = max(base, int(first_id) - 1)
    return base

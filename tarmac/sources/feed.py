"""Landed feed records and the master and staging tables as Parquet.

A landed feed table holds one row per data record of a delivered file, with
the file name, its snapshot date, when it landed, the 1-based record number
and the 18 text fields. A re-sent file repeats its rows exactly, so records
are identified by ``(feed_file, line_no)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ("feed_file", "line_no")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value=None) -> dt.datetime:
    """A run time as a naive timestamp in whole seconds.

    ``None`` reads the clock (UTC) once; a run passes the result everywhere,
    so all rows it writes share one time.
    """
    if value is None:
        value = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        ts = value
    elif isinstance(value, dt.date):
        ts = dt.datetime(value.year, value.month, value.day)
    else:
        ts = dt.datetime.fromisoformat(str(value))
    return ts.replace(tzinfo=None, microsecond=0)


def feed_records(feed: DataFrame, snapshot_date=None, columns=None,
                 feed_files=None) -> DataFrame:
    """Distinct feed records, optionally of one snapshot date or some files.

    Copies of a record (same ``feed_file`` and ``line_no``) count once. The
    date and file filters are plain predicates, so they reach the Parquet
    scan, and ``columns`` prunes the fields read before the de-duplicating
    shuffle.
    """
    if snapshot_date is not None:
        feed = feed.where(F.col("snapshot_date") == F.lit(as_date(snapshot_date)))
    if feed_files is not None:
        feed = feed.where(F.col("feed_file").isin(list(feed_files)))
    if columns is not None:
        wanted = list(dict.fromkeys([*RECORD_KEY, *columns]))
        feed = feed.select(*wanted)
    return distinct_records(feed)


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per ``(feed_file, line_no)``, keeping any one of its copies.

    Copies are combined on each task before the shuffle, so a re-sent file does
    not travel twice. Spark sorts both sides of it, as text cannot be kept in a
    hash aggregate's buffer.
    """
    others = [c for c in feed.columns if c not in RECORD_KEY]
    if not others:
        return feed.distinct()
    kept = (feed.groupBy(*RECORD_KEY)
            .agg(F.any_value(F.struct(*others)).alias("_record"))
            .select(*RECORD_KEY, "_record.*"))
    return kept.select(*feed.columns)


def distinct_files(feed: DataFrame) -> DataFrame:
    """As :func:`distinct_records`, for many files of which few were sent again.

    The keys of all records tell which files hold copies. Only those files' whole
    records are shuffled; the names of these files go to every task.
    """
    again = feed.groupBy(*RECORD_KEY).count().where("count > 1").select(F.col("feed_file").alias("_again")).distinct()
    same_file = F.col("feed_file").eqNullSafe(F.col("_again"))
    return feed.join(F.broadcast(again), same_file, "left_anti").unionByName(
        distinct_records(feed.join(F.broadcast(again), same_file, "left_semi")))

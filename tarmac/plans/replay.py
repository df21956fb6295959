"""Rebuild the master from all landed feed files.

Each distinct feed file is one run, starting from the master the previous run
left, with ``run_ts`` = the file's landing time cut to whole seconds. A run
refused by the merge's cardinality check changes nothing and the replay goes
on. Every applied file leaves its own numbered master. The master carries
``history_action``: ``insert`` if some run inserted the row, else ``update`` if
some run updated it, else ``unchanged`` if some run matched it, else
``retained``.

All files are applied in one pass (:mod:`tarmac.plans.fold`). Only the list of
files (one small row per file) reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.plans import fold, refresh
from tarmac.plans.fold import FeedFile
from tarmac.plans.refresh import RunResult, Warehouse
from tarmac.sources import snapshots
from tarmac.sources.feed import distinct_files

#: Orders in which files can be applied.
ORDERS = {
    "snapshot": ("snapshot_date", "landed_at", "feed_file"),
    "landed": ("landed_at", "feed_file"),
}


@dataclass
class ReplayResult:
    warehouse: Warehouse
    runs: list[RunResult] = field(default_factory=list)

    @property
    def failed(self) -> list[tuple[str, list]]:
        """Files whose run was refused, with a sample of the keys matched twice."""
        return [(r.label, r.failed_keys) for r in self.runs if r.status != "ok"]

    def refused_keys(self, spark: SparkSession) -> DataFrame:
        """Every key that made a run refuse, with the file of that run."""
        columns = "identifier string, target_rows bigint, source_rows bigint, feed_file string"
        out = spark.createDataFrame([], columns)
        for version in sorted({r.refused_version for r in self.runs if r.refused_version is not None}):
            out = out.unionByName(snapshots.read(spark, self.warehouse.refused, version).select(out.columns))
        return out

    def master(self, spark: SparkSession) -> DataFrame:
        """The master after the last run, with the action taken over all runs."""
        return refresh.merged_master(spark, self.warehouse, history=True)

    def change_log(self, spark: SparkSession) -> DataFrame:
        """Every version a run wrote: see :func:`change_log`."""
        return change_log(spark, self.warehouse)


def feed_file_list(feed: DataFrame, order: str = "snapshot") -> list[dict]:
    """Distinct files with their snapshot date and landing time, in apply order."""
    rows = (feed.select("feed_file", "snapshot_date", "landed_at")
            .groupBy("feed_file")
            .agg(F.min("snapshot_date").alias("snapshot_date"),
                 F.min("landed_at").alias("landed_at"))
            .collect())
    keys = ORDERS[order]
    return sorted((r.asDict() for r in rows), key=lambda r: tuple(r[k] for k in keys))


def replay(spark: SparkSession, feed: DataFrame, initial_master: DataFrame, wh: Warehouse,
           order: str = "snapshot") -> ReplayResult:
    """Apply every new file of ``feed`` in ``order`` and return what each run did.

    Files that the warehouse has applied or refused before are left out, so a
    replay can be repeated as the feed grows.
    """
    done = refresh.files_done(spark, wh)
    files = [file for file in feed_file_list(feed, order) if file["feed_file"] not in done]
    runs = []
    if files:
        new = feed.where(F.col("feed_file").isin([file["feed_file"] for file in files])) if done else feed
        version = snapshots.publish(distinct_files(new), wh.raw)
        runs = fold.apply_files(snapshots.read(spark, wh.raw, version), [
            FeedFile(file["feed_file"], file["landed_at"].replace(microsecond=0), {"snapshot_date": str(file["snapshot_date"])})
            for file in files], wh, initial_master)
    refresh.publish_if_none(spark, wh, initial_master)
    return ReplayResult(wh, runs)


def change_log(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every inserted or updated master row version, with the run that wrote it.

    A type-1 master keeps only the latest values; the numbered snapshots keep
    the rest. One row per master row and published snapshot whose run
    inserted or updated it, with the snapshot number and the feed file of
    the run. Of runs that were written together their stored states are read,
    of all others the rows of their snapshot, both with a pushed-down filter.
    """
    columns = [*A.MASTER_COLUMNS, "action", "snapshot", "feed_file"]
    out = spark.createDataFrame([], A.MASTER_SCHEMA).selectExpr("*", "'' as action", "0L as snapshot", "'' as feed_file")
    together: dict[int, list[tuple[int, str]]] = {}
    for version in snapshots.committed_versions(spark, wh.master):
        meta = snapshots.metadata(spark, wh.master, version)
        if "states_in" in meta:
            together.setdefault(meta["states_in"], []).append((version, meta["feed_file"]))
        elif meta.get("feed_file"):
            out = out.unionByName(snapshots.read(spark, wh.master, version).withColumns(
                {"snapshot": F.lit(version).cast("bigint"), "feed_file": F.lit(meta["feed_file"])}).select(columns))
    for last, runs in together.items():
        names = spark.createDataFrame(runs, "snapshot long, feed_file string")
        states = snapshots.read_states(spark, wh.master, last).withColumnRenamed("run", "snapshot")
        out = out.unionByName(states.join(F.broadcast(names), "snapshot").select(columns))
    return out.where(F.col("action").isin("insert", "update"))

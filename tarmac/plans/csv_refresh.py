"""Refresh runs from raw CSV files in a landing folder.

Every file is validated on its own; failed files are listed with their
reason in a quarantine table and change nothing. Loadable files bind their
columns by header name and go through the same typed ingest and merge as
landed feed records, one run per file in landing order.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.operators import ingest
from tarmac.plans import fold, refresh
from tarmac.plans.fold import FeedFile
from tarmac.plans.refresh import Warehouse
from tarmac.plans.replay import ReplayResult
from tarmac.sources import csv_folder, snapshots
from tarmac.sources.csv_folder import CsvFolder

log = logging.getLogger("tarmac.csv")


def quarantine_root(wh: Warehouse) -> str:
    return f"{wh.root.rstrip('/')}/quarantine"


def typed_root(wh: Warehouse) -> str:
    return f"{wh.root.rstrip('/')}/typed"


def _read(spark: SparkSession, landing: str, wh: Warehouse) -> tuple[CsvFolder, DataFrame]:
    """The parsed files of a folder and the published report on each of them."""
    files = csv_folder.read_folder(spark, landing)
    report = csv_folder.validate_files(files, A.FEED_COLUMNS)
    version = snapshots.publish(report, quarantine_root(wh), {"landing": landing})
    checked = snapshots.read(spark, quarantine_root(wh), version)
    failed = checked.where(F.col("status") == "failed").select("file_name", "reason").collect()
    for row in failed:
        log.warning("file %s quarantined: %s", row["file_name"], row["reason"])
    return files, checked


def validate(spark: SparkSession, landing: str, wh: Warehouse) -> DataFrame:
    """Validate every file in ``landing``; publish the failed ones with reasons."""
    return _read(spark, landing, wh)[1]


def typed_ingest(spark: SparkSession, landing: str, wh: Warehouse) -> DataFrame:
    """Typed staging rows of every loadable file, published as a table.

    Failed files are reported in the quarantine table and give no rows;
    records whose id does not parse give no row.
    """
    files, _ = _read(spark, landing, wh)
    typed = ingest.typed_projection(csv_folder.bound_records(files, A.FEED_COLUMNS), keep=("file_name", "record_no"))
    version = snapshots.publish(typed, typed_root(wh), {"landing": landing})
    return snapshots.read(spark, typed_root(wh), version)


def csv_replay(spark: SparkSession, landing: str, landed: DataFrame, initial_master: DataFrame,
               wh: Warehouse) -> ReplayResult:
    """Apply each loadable file as one run, in landing order.

    ``landed`` lists ``file_name`` and ``landed_at`` for the files (one small
    row per file, named by its path below ``landing``); ties in landing time go by file name. Each run's
    ``run_ts`` is its landing time cut to whole seconds. Every file is parsed
    once, and all are applied in one pass. Files that the warehouse
    has applied or refused before are left out, so the refresh can be repeated
    on a growing folder. Loadable files that ``landed`` does not list stop it
    before anything is applied.
    """
    files, report = _read(spark, landing, wh)
    runs = (report.where(F.col("status") == "ok").select("file_name")
            .join(landed.select("file_name", "landed_at"), "file_name", "left")
            .collect())
    unlisted = sorted(r["file_name"] for r in runs if r["landed_at"] is None)
    if unlisted:
        raise ValueError(f"no landing time for {len(unlisted)} loadable file(s): {', '.join(unlisted)}")
    done = refresh.files_done(spark, wh)
    runs = [r for r in runs if r["file_name"] not in done]
    applied = []
    if runs:
        bound = csv_folder.bound_records(files, A.FEED_COLUMNS).withColumnsRenamed(
            {"file_name": "feed_file", "record_no": "line_no"})
        if done:
            bound = bound.where(F.col("feed_file").isin([r["file_name"] for r in runs]))
        version = snapshots.publish(bound, wh.raw, {"landing": landing})
        applied = fold.apply_files(snapshots.read(spark, wh.raw, version), [
            FeedFile(r["file_name"], r["landed_at"].replace(microsecond=0))
            for r in sorted(runs, key=lambda r: (r["landed_at"], r["file_name"]))], wh, initial_master)
    refresh.publish_if_none(spark, wh, initial_master)
    return ReplayResult(wh, applied)

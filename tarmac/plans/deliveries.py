"""Recurring refreshes from landing folders, with a ledger of what became of each file.

Files come as a DataFrame of ``path``, ``landed_at`` and ``body`` bytes. Every
new file gets one ledger row: ``applied``, ``repeated`` (a file of that name was
applied before), ``failed`` (quarantined with a reason) or ``refused`` (a master
key matches several of its rows). A failed or refused file can be delivered
again under the same name.

The master's commit markers say which files were applied, with their counts. A
run that stopped before it wrote the ledger can thus be started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.plans import fold, refresh
from tarmac.plans.fold import FeedFile
from tarmac.plans.refresh import Warehouse
from tarmac.session import work_dir
from tarmac.sources import csv_files, snapshots
from tarmac.sources.feed import read_table

COUNTS = ("staged", "rejected", "updated", "inserted")
LEDGER_SCHEMA = "path string, outcome string, " + ", ".join(f"{c} bigint" for c in COUNTS)


def folder_of(path: str):
    """The part of a path before its last slash, empty if there is none."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def quarantine(files: DataFrame) -> DataFrame:
    """Files that must not be loaded, with the reason, size and unchanged bytes."""
    return files.withColumn("reason", csv_files.refusal_reason("body", A.FEED_COLUMNS)).where(
        "reason is not null").select(
        "path", folder_of("path").alias("folder"), "reason",
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("size_bytes"), "landed_at", "body")


def ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row for every file that a run has dealt with."""
    root = f"{wh.root.rstrip('/')}/ledger"
    parts = [f"{snapshots.snapshot_path(root, v)}/data" for v in snapshots.committed_versions(spark, root)]
    return spark.read.schema(LEDGER_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], LEDGER_SCHEMA)


def _applied(spark: SparkSession, wh: Warehouse) -> dict[str, dict]:
    """The commit marker of each applied file, by file name."""
    markers = (snapshots.metadata(spark, wh.master, v) for v in snapshots.committed_versions(spark, wh.master))
    return {marker["feed_file"]: marker for marker in markers if marker.get("feed_file")}


def refresh_folder(spark: SparkSession, files: DataFrame, initial_master: DataFrame, wh: Warehouse) -> None:
    """Apply the files that the ledger does not hold yet, in landing order, one run each.

    Without new files nothing is written. The driver sees the new files'
    paths and landing times, never their contents.
    """
    new = files.select("path", "landed_at").join(ledger(spark, wh).select("path"), "path", "left_anti").collect()
    if not new:
        return
    applied = _applied(spark, wh)
    names = {row["path"]: row["path"].rpartition("/")[2] for row in new}
    fresh = files.where(F.col("path").isin([path for path, name in names.items() if name not in applied]))
    bad = f"{wh.root.rstrip('/')}/quarantine"
    version = snapshots.publish(quarantine(fresh), bad)
    failed = {row["path"] for row in snapshots.read(spark, bad, version).select("path").collect()}

    bound = csv_files.bound_records(
        fresh.select(F.col("path").alias("file_name"), F.col("body").alias("content")), A.FEED_COLUMNS
    ).withColumnsRenamed({"file_name": "feed_file", "record_no": "line_no"})
    version = snapshots.publish(bound, wh.raw)
    rows = sorted(new, key=lambda r: (r["landed_at"], r["path"]))
    loadable = [FeedFile(r["path"], r["landed_at"].replace(microsecond=0), {"feed_file": names[r["path"]], "path": r["path"]}, names[r["path"]])
                for r in rows if r["path"] not in failed and names[r["path"]] not in applied]
    results = {r.label: r for r in fold.apply_files(snapshots.read(spark, wh.raw, version), loadable, wh, initial_master)}

    entries = []
    for path in (row["path"] for row in rows):
        earlier, result = applied.get(names[path]), results.get(path)
        if result is not None:
            outcome = {"ok": "applied", "failed": "refused"}.get(result.status, result.status)
            counts = {c: getattr(result, c) for c in COUNTS}
        elif earlier is not None:
            outcome, counts = "applied" if earlier.get("path") == path else "repeated", earlier
        else:
            outcome = "failed"
        entries.append((path, outcome, *(int(counts[c] or 0) if outcome == "applied" else None for c in COUNTS)))
    snapshots.publish(spark.createDataFrame(entries, LEDGER_SCHEMA), f"{wh.root.rstrip('/')}/ledger", partitions=1)


def quarantine_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed file that must not be loaded, by landing folder; their bytes stay in a table."""
    root = work_dir(spark, "quarantine")
    version = snapshots.publish(quarantine(read_table(spark, folder, "landing_files")), root)
    return snapshots.read(spark, root, version).drop("body")


def recurring_csv_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after one refresh for each landing folder, all on one warehouse."""
    wh, master = Warehouse(work_dir(spark, "deliveries")), read_table(spark, folder, "airport_master")
    files = read_table(spark, folder, "landing_files")
    for (landing,) in sorted(files.select(folder_of("path")).distinct().collect()):
        refresh_folder(spark, files.where(folder_of("path") == landing), master, wh)
    return ledger(spark, wh)

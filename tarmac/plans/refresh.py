"""One refresh run: stage a set of feed records, merge them, publish.

A run follows the job's steps in order:

1. parse the records (typed projection), counting records read, rejected and
   field warnings on the way (``DataFrame.observe``, no extra pass);
2. publish the staged rows as a new staging snapshot, and the parse
   diagnostics as a table next to it;
3. read the staged rows back, so that the merge, its checks and key
   allocation all see one fixed copy rather than re-running the parse;
4. refuse the run if a master key would be updated twice;
5. merge and publish the master as a new snapshot, with an ``action`` column
   telling what the run did to each row;
6. log and return the counts.

The master snapshot is the only thing readers of the master see; a failed or
interrupted run leaves the previous snapshot in place.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.operators import ingest
from tarmac.operators.compare import diff
from tarmac.operators.keys import high_water_mark
from tarmac.operators.merge import (MergeCardinalityError, cardinality_violations,
                                     merge_upsert)
from tarmac.sources import snapshots
from tarmac.sources.feed import as_timestamp

log = logging.getLogger("tarmac.refresh")

# Rank of each action when several runs touch a row: the strongest wins.
ACTION_RANK = {"retained": 0, "unchanged": 1, "update": 2, "insert": 3}


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of one master table and its staging and diagnostics."""

    root: str

    @property
    def master(self) -> str:
        return f"{self.root.rstrip('/')}/master"

    @property
    def staging(self) -> str:
        return f"{self.root.rstrip('/')}/staging"

    @property
    def diagnostics(self) -> str:
        return f"{self.root.rstrip('/')}/diagnostics"

    @property
    def raw(self) -> str:
        return f"{self.root.rstrip('/')}/raw"

    @property
    def refused(self) -> str:
        return f"{self.root.rstrip('/')}/refused"


@dataclass
class RunResult:
    """What one run did. ``status`` is ``'ok'`` or ``'failed'``."""

    status: str
    run_ts: dt.datetime
    records: int = 0
    rejected: int = 0
    staged: int = 0
    warnings: int = 0
    updated: int | None = None
    inserted: int | None = None
    master_version: int | None = None
    staging_version: int | None = None
    #: The first keys that refused the run; ``refused_keys`` counts them all.
    failed_keys: list = field(default_factory=list)
    refused_keys: int = 0
    label: str | None = None
    refused_version: int | None = None

    @property
    def affected(self):
        if self.updated is None:
            return None
        return self.updated + self.inserted


def empty_master(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], A.MASTER_SCHEMA)


def current_master(spark: SparkSession, wh: Warehouse, initial: DataFrame | None = None,
                   history: bool = False) -> DataFrame:
    """The latest published master without its run columns.

    Columns beyond the standard ones stay; ``history`` keeps history_action.

    Falls back to ``initial``, then to an empty master, when nothing has
    been published yet.
    """
    if snapshots.latest_version(spark, wh.master) is not None:
        df = snapshots.read(spark, wh.master)
        return df.drop("action", *([] if history else ["history_action"]))
    return initial if initial is not None else empty_master(spark)


def stage(spark: SparkSession, records: DataFrame, wh: Warehouse, meta: dict | None = None,
          fixed: bool = False):
    """Parse ``records`` and publish staging rows and diagnostics.

    Returns ``(staging_version, counts)`` with counts of records, rejected,
    staged and warnings. Unless ``fixed`` says they already are a stored
    table, the records are first written once as a raw-text snapshot next to
    staging: the de-duplicating shuffle upstream then runs once, both outputs
    read the same rows, and the raw records stay as an audit of what was read.
    """
    if not fixed:
        raw_version = snapshots.publish(records, wh.raw, dict(meta or {}))
        records = snapshots.read(spark, wh.raw, raw_version)
    stats = Observation("load_counts")
    rejected = ingest.key_rejected()
    observed = records.observe(
        stats,
        F.count(F.lit(1)).alias("records"),
        F.count_if(rejected).alias("rejected"),
        F.sum(F.when(~rejected, ingest.warnings_per_record()).otherwise(0))
        .cast("long").alias("warnings"))
    typed = ingest.typed_projection(observed, keep=())
    version = snapshots.publish(typed, wh.staging, {**(meta or {}), "merged": False})
    counts = {k: int(v or 0) for k, v in stats.get.items()}
    counts["staged"] = counts["records"] - counts["rejected"]
    snapshots.publish(ingest.parse_diagnostics(records), wh.diagnostics,
                      {**(meta or {}), "staging_version": version})
    log.info("staged %(staged)d of %(records)d records (%(rejected)d rejected, "
             "%(warnings)d field warnings)", counts)
    return version, counts


def merge_and_publish(spark: SparkSession, staged: DataFrame, master: DataFrame,
                      wh: Warehouse, run_ts, first_id=None, meta: dict | None = None,
                      carry_history: bool = False, max_id: int | None = None,
                      key_order: bool = True) -> RunResult:
    """Merge staged rows into ``master`` and publish the result.

    With ``carry_history`` the master carries ``history_action``, the
    strongest action any earlier run took on the row, and it is updated with
    this run's action. ``max_id`` is the master's highest id when known; the
    published snapshot records its own, counted while it is written.
    """
    run_ts = as_timestamp(run_ts)
    source = A.normalize_source(staged)
    if max_id is None:
        max_id = known_max_id(spark, wh)
    if max_id is None:
        max_id = high_water_mark(master)
    try:
        merged = merge_upsert(master, source, run_ts, first_id=first_id, max_id=max_id,
                              key_order=key_order)
    except MergeCardinalityError as err:
        # The error carries a sample for the log; every offending key is
        # written as a table next to the run, without passing the driver.
        refused = snapshots.publish(cardinality_violations(master, source), wh.refused,
                                    {**(meta or {}), "run_ts": run_ts.isoformat(sep=" ")})
        log.warning("run refused, nothing published (keys in %s v%d): %s",
                    wh.refused, refused, err)
        return RunResult("failed", run_ts, failed_keys=err.keys, refused_keys=err.total,
                         label=(meta or {}).get("label"), refused_version=refused)
    if carry_history:
        merged = merged.withColumn("history_action", _stronger(F.col("history_action"),
                                                               F.col("action")))
    stats = Observation("merge_counts")
    observed = merged.observe(stats,
                              F.count_if(F.col("action") == "update").alias("updated"),
                              F.count_if(F.col("action") == "insert").alias("inserted"),
                              F.max("id").alias("max_id"))

    def figures() -> dict:
        found = stats.get
        return {"updated": found["updated"], "inserted": found["inserted"], "max_id": max(max_id, found["max_id"] or 0)}

    version = snapshots.publish(
        observed, wh.master, {**(meta or {}), "run_ts": run_ts.isoformat(sep=" ")}, late_meta=figures)
    counts = stats.get
    result = RunResult("ok", run_ts, updated=int(counts["updated"] or 0),
                       inserted=int(counts["inserted"] or 0), master_version=version,
                       label=(meta or {}).get("label"))
    log.info("master snapshot %d published: %d updated, %d inserted, %d affected",
             version, result.updated, result.inserted, result.affected)
    return result


def known_max_id(spark: SparkSession, wh: Warehouse):
    """The highest id of the latest published master, from its commit marker."""
    version = snapshots.latest_version(spark, wh.master)
    if version is None:
        return None
    value = snapshots.metadata(spark, wh.master, version).get("max_id", "unknown")
    if value == "unknown":
        return None
    return 0 if value is None else int(value)


def _stronger(a, b):
    rank = F.create_map(*[x for k, v in ACTION_RANK.items() for x in (F.lit(k), F.lit(v))])
    return F.when(a.isNull(), b).when(rank[a] >= rank[b], a).otherwise(b)


def run_refresh(spark: SparkSession, records: DataFrame, wh: Warehouse, run_ts,
                initial_master: DataFrame | None = None, first_id=None,
                meta: dict | None = None, carry_history: bool = False,
                fixed: bool = False, key_order: bool = True,
                after_stage=None) -> RunResult:
    """Stage ``records`` and merge them into the warehouse's current master.

    ``run_ts`` of None reads the clock once for the whole run. ``fixed``
    tells that ``records`` are already a stored table of distinct records.
    ``key_order`` False numbers new rows without a global sort.
    ``after_stage``, if given, is called once the staging rows are published
    and before the merge; an exception there stops the run with nothing
    published but its staging.
    """
    run_ts = as_timestamp(run_ts)
    meta = dict(meta or {})
    staging_version, counts = stage(spark, records, wh, meta, fixed=fixed)
    if after_stage is not None:
        after_stage()
    staged = snapshots.read(spark, wh.staging, staging_version)
    master = current_master(spark, wh, initial_master,
                            history=carry_history)
    if carry_history and "history_action" not in master.columns:
        master = master.withColumn("history_action", F.lit(None).cast("string"))
    result = merge_and_publish(spark, staged, master, wh, run_ts, first_id,
                               {**meta, **counts, "staging_version": staging_version},
                               carry_history=carry_history, key_order=key_order)
    result.staging_version = staging_version
    for key, value in counts.items():
        setattr(result, key, value)
    return result


def merged_master(spark: SparkSession, wh: Warehouse, version: int | None = None,
                  history: bool = False) -> DataFrame:
    """A published master with its ``action`` column (or the replay history)."""
    df = snapshots.read(spark, wh.master, version)
    extra = [c for c in df.columns if c not in (*A.MASTER_COLUMNS, "action", "history_action")]
    action = F.col("history_action").alias("action") if history else F.col("action")
    return df.select(*A.MASTER_COLUMNS, *extra, action)


def snapshot_diff(spark: SparkSession, wh: Warehouse, first: int, second: int) -> DataFrame:
    """What differs between two published masters, named by snapshot number."""
    before, after = (snapshots.read(spark, wh.master, version).drop("action", "history_action")
                     for version in (first, second))
    return diff(before, after)


def markers(spark: SparkSession, wh: Warehouse) -> list[dict]:
    """The commit markers of all published masters and of all refused runs."""
    return [snapshots.metadata(spark, root, version)
            for root in (wh.master, wh.refused) for version in snapshots.committed_versions(spark, root)]


def files_done(spark: SparkSession, wh: Warehouse) -> set[str]:
    """Feed files that a published master or a refused run names."""
    return {name for marker in markers(spark, wh) for name in (marker.get("feed_file"), *marker.get("feed_files", [])) if name}


def publish_if_none(spark: SparkSession, wh: Warehouse, initial_master: DataFrame) -> None:
    """Publish the starting master, every row retained, when no run has published one."""
    if snapshots.latest_version(spark, wh.master) is None:
        snapshots.publish(initial_master.withColumn("action", F.lit("retained"))
                          .withColumn("history_action", F.lit("retained")), wh.master,
                          {"empty_replay": True})


def pending_staging(spark: SparkSession, wh: Warehouse):
    """The staging snapshot a stopped run left behind, if no master used it yet."""
    latest = snapshots.latest_version(spark, wh.staging)
    if latest is None or "files" in snapshots.metadata(spark, wh.staging, latest):
        return None  # staging of many files is made anew from their records
    master_version = snapshots.latest_version(spark, wh.master)
    if master_version is not None:
        used = snapshots.metadata(spark, wh.master, master_version).get("staging_version")
        if used is not None and int(used) >= latest:
            return None
    return latest


def adopt_staging(spark: SparkSession, staging: DataFrame, wh: Warehouse,
                  meta: dict | None = None) -> int:
    """Register a staging table written elsewhere as the warehouse's staging."""
    return snapshots.publish(staging.select(*A.FEED_COLUMNS), wh.staging,
                             {**(meta or {}), "merged": False, "adopted": True})


def resume_merge(spark: SparkSession, wh: Warehouse, run_ts,
                 initial_master: DataFrame | None = None, first_id=None) -> RunResult | None:
    """Finish a run that stopped after staging: merge the pending staging rows.

    Staging rows are used as stored, apart from empty text counting as NULL
    (the normalisation does that). Returns None when nothing is pending.
    """
    version = pending_staging(spark, wh)
    if version is None:
        return None
    staged = snapshots.read(spark, wh.staging, version)
    master = current_master(spark, wh, initial_master)
    result = merge_and_publish(spark, staged, master, wh, run_ts, first_id,
                               {"staging_version": version, "resumed": True})
    result.staging_version = version
    return result

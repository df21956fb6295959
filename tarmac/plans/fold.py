"""Apply many feed files to the master in one pass, as if each were a run of its own.

Running one refresh per file costs a set of Spark jobs and a copy of the master
for each. Here the number of jobs does not depend on the number of files:

1. all records are staged together, each row with its file;
2. refusals are settled first. A file is refused if one of its keys stands on
   two of its rows while the master holds that key, from the start or from an
   earlier file that was applied. Only keys that some file repeats are looked
   at, and only pairs of files reach the driver;
3. each key's rows of all applied files are put in file order, at most one per
   file, and folded over the master row with the change rule. The first file to
   bring a new key inserts its rows, which later files then update;
4. the fold keeps the state of a row after every file that touched it. The
   touched rows with their states are one table next to the final master; from
   these two any master in between can be read by its number.

Commit markers are written in file order once all data is there. A job that
stops half way through them leaves a master that is whole after some file, and
the next one goes on from there.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.operators import ingest
from tarmac.operators.keys import high_water_mark, number_rows
from tarmac.operators.merge import change_condition
from tarmac.plans import refresh
from tarmac.plans.refresh import RunResult, Warehouse
from tarmac.session import work_dir
from tarmac.sources import snapshots

log = logging.getLogger("tarmac.fold")

SPEC = A.AIRPORT_MERGE
#: Keys of a refused file that its result names; the refused table holds them all.
NAMED_KEYS = 100


@dataclass(frozen=True)
class FeedFile:
    """One file to apply. ``feed_file`` is its name in the records."""

    feed_file: str
    run_ts: dt.datetime
    meta: dict = field(default_factory=dict)
    #: Of the files that share this, only the first that is not refused is applied.
    name: str | None = None


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stage(records: DataFrame, files: list[FeedFile], wh: Warehouse) -> tuple[DataFrame, int, dict[str, dict]]:
    """Staged source rows with their file's number and run time, the staging snapshot, and counts by file."""
    spark = records.sparkSession
    counts = {row["feed_file"]: row.asDict() for row in ingest.load_counts(records).collect()}
    version = snapshots.publish(ingest.typed_projection(records, keep=("feed_file",)), wh.staging, {"files": len(files)})
    snapshots.publish(ingest.parse_diagnostics(records), wh.diagnostics, {"staging_version": version})
    order = spark.createDataFrame([(f.feed_file, n, f.run_ts) for n, f in enumerate(files)],
                                  "feed_file string, file_no int, run_ts timestamp_ntz")
    staged = snapshots.read(spark, wh.staging, version).join(F.broadcast(order), "feed_file")
    return _stored(A.normalize_source(staged, keep=("file_no", "run_ts")), "source"), version, counts


def _settle(source: DataFrame, master: DataFrame, files: list[FeedFile], wh: Warehouse, meta: dict
            ) -> tuple[list[int], dict[int, list[str]], dict[int, int], int | None]:
    """Numbers of the files to apply; of refused ones the first keys and their count, and the table that holds all."""
    keyed = source.where(F.col(SPEC.key).isNotNull()).select(SPEC.key, "file_no")
    rows = _stored(keyed.groupBy(SPEC.key, "file_no").agg(F.count(F.lit(1)).alias("rows")).join(
        keyed.groupBy(SPEC.key, "file_no").count().where("count > 1").select(SPEC.key).distinct(), SPEC.key, "left_semi"), "repeated-keys")
    held = _stored(master.select(SPEC.key).join(rows.select(SPEC.key).distinct(), SPEC.key, "left_semi").groupBy(SPEC.key).agg(
        F.count(F.lit(1)).alias("held")), "held-keys")
    repeated = rows.where("rows > 1")
    # (file, -1): the master held a repeated key from the start; (file, earlier): an earlier file has that key.
    earlier = repeated.join(rows.select(SPEC.key, F.col("file_no").alias("earlier")), SPEC.key).where("earlier < file_no")
    needs = repeated.join(held, SPEC.key, "left_semi").select("file_no", F.lit(-1).alias("earlier")).unionByName(
        earlier.select("file_no", "earlier")).distinct().collect()
    reasons: dict[int, set[int]] = {}
    for row in needs:
        reasons.setdefault(row["file_no"], set()).add(row["earlier"])
    applied, names, refused = {-1}, set(), []
    for n, file in enumerate(files):
        if file.name is not None and file.name in names:
            continue
        if reasons.get(n, set()) & applied:
            refused.append(n)
        else:
            applied.add(n)
            names.add(file.name)
    done = sorted(applied - {-1})
    if not refused:
        return done, {}, {}, None

    brought = rows.where(F.col("file_no").isin(done)).groupBy(SPEC.key).agg(
        F.min("file_no").alias("first"), F.min_by("rows", "file_no").alias("brought"))
    labels = source.sparkSession.createDataFrame([(n, files[n].feed_file) for n in refused], "file_no int, feed_file string")
    version = snapshots.publish(repeated.join(F.broadcast(labels), "file_no").join(held, SPEC.key, "left").join(
        brought, SPEC.key, "left").where("held is not null or first < file_no").select(
        SPEC.key, F.coalesce("held", "brought").alias("target_rows"), F.col("rows").alias("source_rows"), "feed_file", "file_no"),
        wh.refused, {**meta, "feed_files": [files[n].feed_file for n in refused]})
    table = snapshots.read(source.sparkSession, wh.refused, version)
    totals = {row["file_no"]: row["count"] for row in table.groupBy("file_no").count().collect()}
    first = table.withColumn("rank", F.expr(f"row_number() over (partition by file_no order by {SPEC.key})")).where(
        F.col("rank") <= NAMED_KEYS).orderBy("file_no", "rank").collect()
    keys = {n: [row[SPEC.key] for row in first if row["file_no"] == n] for n in refused}
    return done, keys, totals, version


#: What a row holds after a run: all that later runs can change, and what the run did.
_STATE = (*SPEC.tracked, SPEC.modified, SPEC.version, "action", "history_action", "run")


def _after(states: Column, event: Column) -> Column:
    """``states`` with the row's state after one more source row."""
    last = F.element_at(states, -1)
    changed = change_condition(SPEC, last.getField, event.getField)
    inserted = last["history_action"] == "insert"
    updated = F.struct(*[event[c].alias(c) for c in SPEC.tracked], event["run_ts"].alias(SPEC.modified),
                       (last[SPEC.version] + 1).alias(SPEC.version), F.lit("update").alias("action"),
                       F.when(inserted, "insert").otherwise("update").alias("history_action"), event["run"].alias("run"))
    same = F.struct(*[last[c].alias(c) for c in (*SPEC.tracked, SPEC.modified, SPEC.version)], F.lit("unchanged").alias("action"),
                    F.when(last["history_action"].isin("insert", "update"), last["history_action"]).otherwise("unchanged").alias("history_action"),
                    event["run"].alias("run"))
    return F.concat(states, F.array(F.when(changed, updated).otherwise(same)))


def _folded(source: DataFrame, master: DataFrame, max_id: int) -> DataFrame:
    """Every touched or new master row, with its ``states`` in order; the first is the one before the runs."""
    live = source.where(F.col(SPEC.key).isNotNull())
    first = live.groupBy(SPEC.key).agg(F.min("run").alias("first_run")).join(
        master.select(SPEC.key).where(F.col(SPEC.key).isNotNull()), SPEC.key, "left_anti")
    # Joined by key alone, rows need not be shuffled again to be put in order by key.
    marked = live.join(first, SPEC.key, "left")
    new = marked.where("run = first_run").select(*source.columns).unionByName(
        source.where(F.col(SPEC.key).isNull()))
    numbered = number_rows(new, ("run", *SPEC.insert_order), max_id, id_col=SPEC.id_column)
    own = {SPEC.created: F.col("run_ts"), SPEC.modified: F.col("run_ts"), SPEC.version: F.lit(0).cast("long"),
           "action": F.lit("insert"), "history_action": F.lit("insert")}
    inserted = numbered.select(*[
        (own[c] if c in own else F.col(c) if c in (SPEC.id_column, SPEC.key, *SPEC.tracked) else F.lit(None)).cast(kind).alias(c)
        for c, kind in master.dtypes], F.lit("insert").alias("action"), "run")

    # One row per key and run: files that repeat a held key are refused, and new rows are taken out here.
    events = marked.where("first_run is null or run > first_run").groupBy(SPEC.key).agg(
        F.sort_array(F.collect_list(F.struct("run", "run_ts", *SPEC.tracked))).alias("events"))
    before = master.withColumns({"action": F.lit("retained"), "run": F.lit(0).cast("long"),
                                 "history_action": F.coalesce("history_action", F.lit("retained"))}).join(events, SPEC.key)
    rows = before.unionByName(inserted.join(events, SPEC.key, "left"))
    state = F.array(F.struct(*_STATE))
    states = F.when(F.col("events").isNull(), state).otherwise(F.aggregate("events", state, _after))
    return rows.select(*[c for c in master.columns if c not in _STATE], states.alias("states"))


def apply_files(records: DataFrame, files: list[FeedFile], wh: Warehouse, initial_master: DataFrame,
                before_publish: Callable[[str], None] | None = None, meta: dict | None = None) -> list[RunResult]:
    """Apply ``files`` in order and return what became of each.

    ``records`` is a stored table of their distinct records: feed_file, line_no
    and the feed's fields. A result's status is ``ok``, ``failed`` for a refused
    file, which changes nothing, or ``repeated`` for a later file of a name
    already applied. ``before_publish`` is called with each file that will be
    applied or refused before anything is published. ``meta`` goes into every
    commit marker.
    """
    spark = records.sparkSession
    if not files:
        return []
    source, staging_version, counts = _stage(records, files, wh)
    for file in files:
        if before_publish is not None:
            before_publish(file.feed_file)
    master = refresh.current_master(spark, wh, initial_master, history=True)
    if "history_action" not in master.columns:
        master = master.withColumn("history_action", F.lit(None).cast("string"))
    done, keys, totals, refused_version = _settle(source, master, files, wh, meta or {})

    results = []
    numbers = snapshots.next_versions(spark, wh.master, len(done))
    run_of = dict(zip(done, numbers, strict=True))
    acted = _publish(source, master, files, run_of, wh, counts, {**(meta or {}), "staging_version": staging_version}) if done else {}
    for n, file in enumerate(files):
        own = counts.get(file.feed_file, {})
        result = RunResult("ok", file.run_ts, **{c: own.get(c, 0) for c in ("records", "rejected", "staged", "warnings")},
                           staging_version=staging_version, label=file.feed_file)
        if n in run_of:
            result.master_version = run_of[n]
            result.updated, result.inserted = (acted.get((run_of[n], action), 0) for action in ("update", "insert"))
        elif n in keys:
            result.status, result.failed_keys, result.refused_keys = "failed", keys[n], totals[n]
            result.refused_version = refused_version
            log.warning("file %s refused; keys matched twice: %s", file.feed_file, keys[n][:20])
        else:
            result.status = "repeated"
        results.append(result)
    return results


def _publish(source: DataFrame, master: DataFrame, files: list[FeedFile], run_of: dict[int, int], wh: Warehouse,
             counts: dict[str, dict], meta: dict) -> dict[tuple[int, str], int]:
    """Write the master after the last file and all states before it; return counts by (run, action)."""
    spark = source.sparkSession
    known = refresh.known_max_id(spark, wh)
    max_id = high_water_mark(master) if known is None else known
    runs = spark.createDataFrame(list(run_of.items()), "file_no int, run long")
    last = max(run_of.values())
    folded = snapshots.write_touched(_folded(source.join(F.broadcast(runs), "file_no"), master, max_id), wh.master, last)
    columns = [*master.drop("history_action").columns, "action", "history_action"]
    now = folded.withColumn("state", F.element_at("states", -1)).select(
        *[F.col(f"state.{c}" if c in _STATE else c).alias(c) for c in columns], "state.run").withColumn(
        "action", F.when(F.col("run") == last, F.col("action")).otherwise("retained")).drop("run")
    # Rows without a key match nothing and stay out of the join.
    has_key = F.col(SPEC.key).isNotNull()
    rest = master.where(has_key).join(folded.select(SPEC.key), SPEC.key, "left_anti").select(master.columns).unionByName(
        master.where(~has_key)).withColumns(
        {"action": F.lit("retained"), "history_action": F.coalesce("history_action", F.lit("retained"))})
    snapshots.write_last(now.unionByName(rest.select(columns)), wh.master, last)

    states = folded.select(F.explode("states").alias("state")).select("state.run", "state.action")
    acted = {(row["run"], row["action"]): row["count"] for row in states.where("run > 0").groupBy("run", "action").count().collect()}
    highest = max_id + sum(n for (_, action), n in acted.items() if action == "insert")
    for n, run in run_of.items():
        file = files[n]
        own = {c: v for c, v in counts.get(file.feed_file, dict.fromkeys(("records", "rejected", "staged", "warnings"), 0)).items() if c != "feed_file"}
        snapshots.commit(spark, wh.master, run, {
            **meta, **own, "feed_file": file.feed_file, "label": file.feed_file, "run_ts": file.run_ts.isoformat(sep=" "),
            "updated": acted.get((run, "update"), 0), "inserted": acted.get((run, "insert"), 0),
            "max_id": highest, "columns": columns, "states_in": last, "row_id": SPEC.id_column, **file.meta})
    return acted

"""Streaming ingest and refresh of feed files landing in a folder.

The stream reads delivered feed records (Parquet files in a landing folder,
the columns of a landed feed table) with Structured Streaming; of every
micro-batch the names of its files are first noted, by ``foreachBatch``. Noted batches are taken
in sets: one by one while a query keeps running, and all together when a query
drains the folder, so that records are read and stored by all tasks at once. Landed
files must stay unchanged in the folder until the query has taken them. A
delivered file can land more than once (a re-send) and in several parts, which
may reach the stream in different batches; each of its records is taken exactly once:

* Append outputs (typed staging history, diagnostics, per-file counts) are
  written per set into ``<table>/epoch=<last batch>`` folders, replaced as a
  whole when the set is taken again after a failure. Records that an earlier
  set took, known by file and line, are skipped; a set looks for them only
  where records of its own files can be.
* The upsert keeps every landed record once in ``<warehouse>/landed`` and applies files from there, so no batch reads the landing folder
  again. With a manifest of record counts a file waits in that table until all
  its records and its announcement are there, and is then applied as one run,
  in the order in which files became complete. Without a manifest each batch
  applies the records it brought; lines of a file that land later are applied
  as a run of their own. The master's commit markers name what was applied, so
  a run cut off before its publish is redone in full after a restart, and a
  published one is never applied twice. :func:`deliveries` reports every file.

Stream progress (which landing files each batch covered and which batches were
taken) lives in the query's checkpoint location, under the
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import airports as A
from tarmac.operators import ingest
from tarmac.plans import fold, refresh
from tarmac.plans.fold import FeedFile
from tarmac.plans.refresh import Warehouse
from tarmac.sources import snapshots
from tarmac.sources.feed import RECORD_KEY

FEED_SCHEMA = T.StructType(
    [T.StructField("feed_file", T.StringType()), T.StructField("snapshot_date", T.DateType()),
     T.StructField("landed_at", T.TimestampNTZType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in A.FEED_COLUMNS])

OUTPUTS = ("staging", "diagnostics", "counts")
_COUNTS = ("records", "rejected", "staged", "warnings")
#: Characters that make a path a pattern for Spark's readers; a backslash before one takes it as it is.
_PATTERN = r"[{}\[\]*?\\]"


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed records, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def _records_of(spark: SparkSession, landing: str, batches: list[str]) -> DataFrame:
    """The records of the landed files that these batches' notes name."""
    paths = [row["value"] for row in spark.read.text(batches).collect()]
    if not paths:
        return spark.createDataFrame([], FEED_SCHEMA)
    reader = spark.read.schema(FEED_SCHEMA)
    if not re.search(_PATTERN, landing):
        reader = reader.option("basePath", landing)  # for columns that stand in folder names
    return reader.parquet(*[re.sub(_PATTERN, r"\\\g<0>", path) for path in paths])


def _take_kept(spark: SparkSession, landing: str, kept: str, take: Callable[[DataFrame, int], None]) -> None:
    """Call ``take`` with the records of all batches not taken yet, and the number of the last one.

    The end of a set is noted before it is taken. After a failure the same
    batches make up the set again, whatever has been noted since.
    """
    fs, folder = snapshots.filesystem(spark, f"{kept}/batches")
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    batches = sorted(int(name.removeprefix("epoch=")) for name in names if name.startswith("epoch="))
    begun, taken = f"{kept}/begun", f"{kept}/taken"
    if batches and batches[-1] > (-1 if (last := snapshots.latest_version(spark, begun)) is None else last):
        snapshots.commit(spark, begun, batches[-1], {})
    done = snapshots.latest_version(spark, taken)
    start = -1 if done is None else done
    for end in snapshots.committed_versions(spark, begun):
        if end > start:
            take(_records_of(spark, landing, [_epoch_path(kept, "batches", n) for n in batches if start < n <= end]), end)
            snapshots.commit(spark, taken, end, {})
            start = end


def _run(spark: SparkSession, landing: str, files_per_batch: int | None, take: Callable[[DataFrame, int], None],
         checkpoint: str, name: str, processing_time: str | None = None, each_batch: bool = False):
    """Start the query; drain what has landed and stop, or keep running.

    With ``processing_time`` (for example ``"1 minute"``) the query keeps
    running and is returned at once, and ``take`` gets every batch; otherwise it
    processes everything that has landed (``availableNow``) and returns when
    done. ``take`` then gets all batches together, unless ``each_batch`` is set.
    """
    kept = f"{checkpoint.rstrip('/')}/kept"

    def handle(batch: DataFrame, epoch: int) -> None:
        paths = sorted(unquote(row["file_path"]) for row in batch.collect())
        snapshots.write_text(batch.sparkSession, _epoch_path(kept, "batches", epoch), "\n".join(paths), replace=True)
        if processing_time or each_batch:
            _take_kept(batch.sparkSession, landing, kept, take)

    # One row for each file that has any; no column of the records is read for this.
    names = read_landing(spark, landing, files_per_batch).where("_metadata.row_index = 0").select("_metadata.file_path")
    writer = (names.writeStream.queryName(name).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    _take_kept(spark, landing, kept, take)
    return query


# --- append outputs -----------------------------------------------------------

def _epoch_path(root: str, table: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/{table}/epoch={epoch:09d}"


#: Folders that stored records are dealt to by file, so that a batch looks for its files' earlier records in a few of them.
SHELVES = 1024
#: Lines of a file that one task de-duplicates and writes.
SLICE_LINES = 100_000
_STORED_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("epoch", T.LongType())])


def _store_new(batch: DataFrame, root: str, epoch: int) -> DataFrame:
    """Store the records that no earlier epoch holds, once each, and return them.

    ``root`` has a folder for each shelf and in it one for each epoch. Records that
    are stored again replace their own folders, and the same ones are new as before.
    A file's lines are brought together in a few tasks, so that a shelf gets few files.
    """
    spark = batch.sparkSession
    shelved = batch.withColumn("shelf", F.pmod(F.crc32(F.coalesce("feed_file", F.lit("")).cast("binary")), F.lit(SHELVES)).cast("int"))
    shelves = [f"{root}/shelf={row[0]}" for row in shelved.select("shelf").distinct().collect()]
    others = [c for c in batch.columns if c not in (*RECORD_KEY, "landed_at")]
    dealt = ["shelf", "slice"]
    records = shelved.withColumn("slice", F.floor(F.col("line_no") / SLICE_LINES)).repartition(*dealt).groupBy(*dealt, *RECORD_KEY).agg(
        F.min("landed_at").alias("landed_at"), F.any_value(F.struct(*others)).alias("_record")).select(
        *RECORD_KEY, "landed_at", "_record.*", "shelf")
    earlier = [shelf for shelf in shelves if snapshots.exists(spark, shelf)]
    if earlier:
        taken = spark.read.schema(_STORED_SCHEMA).option("basePath", root).parquet(*earlier).where(F.col("epoch") < epoch)
        records = records.join(taken.select(*RECORD_KEY), [*RECORD_KEY], "left_anti")
    records.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("shelf", "epoch").parquet(root)
    own = [path for path in (f"{shelf}/epoch={epoch}" for shelf in shelves) if snapshots.exists(spark, path)]
    return spark.read.schema(FEED_SCHEMA).parquet(*own) if own else spark.createDataFrame([], FEED_SCHEMA)


def stream_outputs(records: DataFrame) -> dict[str, DataFrame]:
    """What each append output holds for a set of new feed records."""
    counts = ingest.load_counts(records, ("feed_file", "snapshot_date", "landed_at")).groupBy("feed_file").agg(
        F.min("snapshot_date").alias("snapshot_date"), F.min("landed_at").alias("landed_at"),
        *[F.sum(c).alias(c) for c in _COUNTS])
    return {
        "staging": ingest.typed_projection(
            records, keep=("feed_file", "line_no", "snapshot_date", "landed_at")),
        "diagnostics": ingest.parse_diagnostics(records, keep=("landed_at",)),
        "counts": counts,
    }


def ingest_handler(root: str, outputs=OUTPUTS):
    """A function of landed records and their epoch that writes the chosen append outputs.

    New records are written once below ``raw``; every output is derived from
    that copy, so they are de-duplicated once.
    """
    def handle(landed: DataFrame, epoch: int) -> None:
        built = stream_outputs(_store_new(landed, f"{root.rstrip('/')}/raw", epoch))
        for name in outputs:
            built[name].write.mode("overwrite").parquet(_epoch_path(root, name, epoch))
    return handle


def run_ingest(spark: SparkSession, landing: str, root: str, checkpoint: str,
               outputs=OUTPUTS, files_per_batch: int | None = None,
               processing_time: str | None = None):
    """Write the append outputs for landed files; see :func:`_run` for triggers."""
    return _run(spark, landing, files_per_batch, ingest_handler(root, outputs), checkpoint, "feed_ingest", processing_time)


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An append output over all epochs, without the epoch column.

    Counts of a file that came in several batches are added up.
    """
    rows = spark.read.parquet(f"{root.rstrip('/')}/{name}").drop("epoch")
    if name != "counts":
        return rows
    return rows.groupBy("feed_file").agg(
        F.min("snapshot_date").alias("snapshot_date"), F.min("landed_at").alias("landed_at"),
        *[F.sum(c).alias(c) for c in _COUNTS])


# --- upsert -------------------------------------------------------------------

MANIFEST_SCHEMA = "feed_file string, records long, announced_at timestamp_ntz"


def _landed_root(wh: Warehouse) -> str:
    return f"{wh.root.rstrip('/')}/landed"


def _landed(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Every record that the stream has taken, once."""
    root = _landed_root(wh)
    if not snapshots.exists(spark, root):
        return spark.createDataFrame([], _STORED_SCHEMA)
    return spark.read.schema(_STORED_SCHEMA).parquet(root)


def _progress(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Of each landed or announced file: how much is there, and since when it is complete.

    Only the lines 1 to ``records`` count towards completeness.
    """
    announced = manifest.groupBy("feed_file").agg(F.max("records").alias("records"), F.min("announced_at").alias("announced_at"))
    due = F.col("line_no").between(1, F.col("records"))
    found = landed.join(F.broadcast(announced.select("feed_file", "records")), "feed_file", "left").groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(due).alias("due_landed"), F.max(F.when(due, F.col("landed_at"))).alias("last_due"))
    missing = F.col("records") - F.coalesce("due_landed", F.lit(0))
    return found.join(announced, "feed_file", "full").select(
        "feed_file", F.coalesce("landed", F.lit(0)).cast("long").alias("landed"), missing.alias("missing"),
        F.when(missing == 0, F.greatest("last_due", "announced_at")).alias("completed_at"), "records")


def _apply_complete(spark: SparkSession, wh: Warehouse, initial_master: DataFrame, manifest: str,
                    before: dt.datetime | None, before_publish: Callable[[str], None] | None) -> None:
    """Apply the files that are complete, since before a given time if one is given, oldest first."""
    done = list(refresh.files_done(spark, wh))
    waiting = _landed(spark, wh).where(~F.col("feed_file").isin(done))
    announced = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest).where(~F.col("feed_file").isin(done))
    ready = _progress(waiting, announced).where("completed_at is not null")
    if before is not None:
        ready = ready.where(F.col("completed_at") < F.lit(before))
    files = sorted((row["completed_at"], row["feed_file"], row["records"]) for row in ready.collect())
    if files:
        whole = spark.createDataFrame([(name, records) for _, name, records in files], "feed_file string, records long")
        lines = waiting.where(F.col("feed_file").isin([name for _, name, _ in files])).join(F.broadcast(whole), "feed_file").where(
            F.col("line_no").between(1, F.col("records"))).select(*A.FEED_COLUMNS, "feed_file", "line_no")
        fold.apply_files(lines, [FeedFile(name, at.replace(microsecond=0)) for at, name, _ in files], wh, initial_master, before_publish)


def _apply_batch(records: DataFrame, wh: Warehouse, initial_master: DataFrame, origin: dict,
                 before_publish: Callable[[str], None] | None) -> None:
    """Apply the records that one batch brought, each file's as a run."""
    spark = records.sparkSession
    done = {name for marker in refresh.markers(spark, wh) if {k: marker.get(k) for k in origin} == origin
            for name in (marker.get("feed_file"), *marker.get("feed_files", []))}
    files = sorted((row["at"], row["feed_file"]) for row in records.groupBy("feed_file").agg(
        F.min("landed_at").alias("at")).collect() if row["feed_file"] not in done)
    fold.apply_files(records.where(F.col("feed_file").isin([name for _, name in files])),
                     [FeedFile(name, at.replace(microsecond=0)) for at, name in files], wh, initial_master, before_publish, origin)


def run_upsert(spark: SparkSession, landing: str, wh: Warehouse, initial_master: DataFrame,
               checkpoint: str, files_per_batch: int | None = None,
               before_publish: Callable[[str], None] | None = None,
               processing_time: str | None = None, manifest: str | None = None):
    """Apply landed files to the master; see :func:`_run` for triggers.

    ``manifest``, if given, is a Parquet table (feed_file, records,
    announced_at) that says how many records each file has; rows may be added
    while the stream runs, also after a file's last part. While the query keeps
    running, a file waits until something newer has landed, so that files are
    applied in the order in which they became complete. A query that drains the
    folder first stores all that has landed and then applies the complete files
    together, so that the master is written once and not for every batch.
    A drained stream that applied nothing publishes the starting master.

    ``before_publish`` is called with each file name after its rows are
    staged and before the master is published; an exception there stops the
    query as a failure would, and a restart with the same ``checkpoint``
    redoes that run.
    """
    def take(landed: DataFrame, epoch: int) -> None:
        session = landed.sparkSession
        records = _store_new(landed, _landed_root(wh), epoch)
        if manifest is None:
            _apply_batch(records, wh, initial_master, {"stream": checkpoint, "epoch": epoch}, before_publish)
        elif processing_time:
            newest = records.agg(F.max("landed_at")).first()[0]
            if newest is not None:
                _apply_complete(session, wh, initial_master, manifest, newest, before_publish)

    query = _run(spark, landing, files_per_batch, take, checkpoint, "feed_upsert", processing_time,
                 each_batch=manifest is None)
    if not processing_time:
        if manifest is not None:
            _apply_complete(spark, wh, initial_master, manifest, None, before_publish)
        refresh.publish_if_none(spark, wh, initial_master)
    return query


def deliveries(spark: SparkSession, wh: Warehouse, manifest: str) -> DataFrame:
    """What became of every landed or announced file.

    outcome is ``applied``, ``refused``, ``incomplete`` or ``unannounced``.
    landed counts a file's distinct lines, missing the announced ones that have
    not landed. completed_at says since when all were there; updated and
    inserted are NULL unless the file was applied.
    """
    applied = [(m["feed_file"], "applied", m["updated"], m["inserted"]) for m in refresh.markers(spark, wh) if m.get("feed_file")]
    refused = [(name, "refused", None, None) for m in refresh.markers(spark, wh) for name in m.get("feed_files", [])]
    outcomes = spark.createDataFrame(applied + refused, "feed_file string, outcome string, updated long, inserted long")
    return _progress(_landed(spark, wh), spark.read.schema(MANIFEST_SCHEMA).parquet(manifest)).join(
        F.broadcast(outcomes), "feed_file", "left").select(
        "feed_file", F.coalesce("outcome", F.when(F.col("missing").isNull(), "unannounced").otherwise("incomplete")).alias("outcome"),
        "landed", "missing", "completed_at", "updated", "inserted")


def failed_files(spark: SparkSession, wh: Warehouse) -> list[dict]:
    """Files whose run was refused, with how many keys did so and the first of them."""
    out = []
    for version in snapshots.committed_versions(spark, wh.refused):
        rows = snapshots.read(spark, wh.refused, version).groupBy("feed_file").agg(
            F.count(F.lit(1)).alias("refused_keys"), F.min("identifier").alias("first_key")).orderBy("feed_file")
        out += [{**row.asDict(), "refused_version": version} for row in rows.collect()]
    return out

"""Named jobs over a folder of Parquet tables.

Each job takes a session and the folder holding ``airport_feed``,
``airport_master`` and ``airport_staging`` (and ``feed_files`` for CSV
jobs), reads whole tables, and returns a DataFrame. Jobs that write (staging,
snapshots) do so under a fresh folder inside the session's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.functions import (empty_to_null, null_default, parse_double, parse_int,
                              province_from_region, upper_text)
from tarmac.operators import duplicates, ingest, merge
from tarmac.plans import refresh, replay
from tarmac.plans.refresh import Warehouse
from tarmac.sources import snapshots
from tarmac.sources.feed import as_timestamp, feed_records, read_table
from tarmac.session import work_dir

DEFAULT_SNAPSHOT = "2026-03-01"
DEFAULT_RUN_TS = "2026-03-02 00:00:00"
SECOND_RUN_TS = "2026-03-03 00:00:00"
RESUME_RUN_TS = "2026-03-01 01:00:00"


def _records(spark, folder, columns=None, snapshot_date=None):
    return feed_records(read_table(spark, folder, "airport_feed"), snapshot_date, columns)


def _master(spark, folder):
    return read_table(spark, folder, "airport_master")


def _source(spark, folder):
    return A.normalize_source(read_table(spark, folder, "airport_staging"))


# --- field parsing ---------------------------------------------------------

def parse_int_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strict integer values of each record's id and elevation."""
    return _records(spark, folder, ["id", "elevation_ft"]).select(
        "feed_file", "line_no", parse_int("id").alias("id_value"),
        parse_int("elevation_ft").alias("elevation_value"))


def parse_double_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strict decimal values of each record's coordinates."""
    return _records(spark, folder, ["latitude_deg", "longitude_deg"]).select(
        "feed_file", "line_no", parse_double("latitude_deg").alias("latitude_value"),
        parse_double("longitude_deg").alias("longitude_value"))


def empty_to_null_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 text fields of each record with empty text stored as NULL."""
    return _records(spark, folder, A.TEXT_COLUMNS).select(
        "feed_file", "line_no", *[empty_to_null(c).alias(c) for c in A.TEXT_COLUMNS])


def upper_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased name, municipality, region and country of each record."""
    cols = ["name", "municipality", "iso_region", "iso_country"]
    return _records(spark, folder, cols).select(
        "feed_file", "line_no", *[upper_text(empty_to_null(c)).alias(c) for c in cols])


def province_from_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """The province of each record: its region code without the country prefix."""
    return _records(spark, folder, ["iso_region", "iso_country"]).select(
        "feed_file", "line_no",
        province_from_region("iso_region", "iso_country").alias("province"))


def null_default_job(spark: SparkSession, folder: str) -> DataFrame:
    """Master text with NULL shown as one space, as the change test reads it."""
    return _master(spark, folder).select(
        "id", *[null_default(c).alias(c) for c in ("name", "city", "province", "country")])


# --- ingest ----------------------------------------------------------------

def reject_invalid_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records dropped because their id is not an integer."""
    return ingest.rejected_records(_records(spark, folder, ["id", "ident"]))


def typed_projection_job(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows of every feed record whose id parses."""
    return ingest.typed_projection(_records(spark, folder))


def parse_diagnostics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected record and every numeric field set to NULL."""
    return ingest.parse_diagnostics(_records(
        spark, folder, ["id", "ident", "latitude_deg", "longitude_deg", "elevation_ft"]))


def load_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Records, rejected, staged and warnings per delivered feed file."""
    return ingest.load_counts(_records(
        spark, folder, ["id", "latitude_deg", "longitude_deg", "elevation_ft"]))


# --- merge parts -----------------------------------------------------------

def normalize_source_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows mapped to the master key and the six tracked attributes."""
    return _source(spark, folder)


def match_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Master and staging rows paired on the natural key."""
    return merge.match_join(_master(spark, folder), _source(spark, folder)).drop("changed")


def change_predicate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each matched pair and whether the master row must be updated."""
    return merge.match_join(_master(spark, folder), _source(spark, folder))


def new_rows_anti_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows whose key is not in the master."""
    return merge.new_rows(_master(spark, folder), _source(spark, folder)).select(
        *A.SOURCE_COLUMNS)


def retain_target_only_job(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows no staging row touches."""
    return merge.retained_rows(_master(spark, folder), _source(spark, folder))


def merge_cardinality_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Master keys that staged rows would update more than once."""
    return merge.cardinality_violations(_master(spark, folder), _source(spark, folder))


def merge_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Updated versions of master rows whose tracked attributes changed."""
    return merge.merge_update(_master(spark, folder), _source(spark, folder),
                              as_timestamp(DEFAULT_RUN_TS))


def merge_insert_job(spark: SparkSession, folder: str) -> DataFrame:
    """New master rows for staging rows whose key is not in the master."""
    return merge.merge_insert(_master(spark, folder), _source(spark, folder),
                              as_timestamp(DEFAULT_RUN_TS))


def surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh ids above the master's highest id for every row to insert."""
    return merge.insert_keys(_master(spark, folder), _source(spark, folder)).select(
        "s_id", "identifier", "id")


def _merged_or_none(spark, folder, run_ts=DEFAULT_RUN_TS):
    try:
        return merge.merge_upsert(_master(spark, folder), _source(spark, folder),
                                  as_timestamp(run_ts))
    except merge.MergeCardinalityError:
        return None


def merge_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The master after a change-aware upsert of the staging table."""
    merged = _merged_or_none(spark, folder)
    if merged is None:
        return spark.createDataFrame([], A.MASTER_SCHEMA).withColumn(
            "action", F.lit(None).cast("string"))
    return merged


def audit_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    """created, modified and version of each merged row with its action."""
    return merge.audit_columns(merge_upsert_job(spark, folder))


def merge_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows updated, inserted, unchanged and retained by one merge."""
    merged = _merged_or_none(spark, folder)
    if merged is None:
        return spark.createDataFrame([], merge.MERGE_COUNTS_SCHEMA)
    return merge.merge_counts(merged)


def changed_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every updated master row, which attributes changed and how; none if the merge is refused."""
    master, source = _master(spark, folder), _source(spark, folder)
    changed = merge.changed_attributes(master, source)
    try:
        merge.check_cardinality(master, source)
    except merge.MergeCardinalityError:
        return changed.limit(0)
    return changed


def master_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers held by more than one master row."""
    return duplicates.master_duplicate_keys(_master(spark, folder))


def source_duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file, identifiers staged more than once, and whether the master holds them."""
    keys = _records(spark, folder, ["id", "ident"]).where(~ingest.key_rejected()).select(
        "feed_file", ingest.typed_column("ident").alias("identifier"))
    return duplicates.source_duplicate_keys(keys, _master(spark, folder))


# --- whole runs ------------------------------------------------------------

def enrich_run(spark: SparkSession, folder: str, snapshot_date=DEFAULT_SNAPSHOT,
               run_ts=DEFAULT_RUN_TS, wh: Warehouse | None = None):
    """One refresh of the master from one snapshot date of the landed feed."""
    wh = wh or Warehouse(work_dir(spark, "refresh"))
    records = _records(spark, folder, snapshot_date=snapshot_date)
    result = refresh.run_refresh(spark, records, wh, as_timestamp(run_ts),
                                 initial_master=_master(spark, folder),
                                 meta={"snapshot_date": str(snapshot_date)})
    return wh, result


def _failed_master(spark):
    return spark.createDataFrame([], A.MASTER_SCHEMA).withColumn(
        "action", F.lit(None).cast("string"))


def airport_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """The master after refreshing it from the 2026-03-01 feed snapshot."""
    wh, result = enrich_run(spark, folder)
    if result.status != "ok":
        return _failed_master(spark)
    return refresh.merged_master(spark, wh, result.master_version)


def master_publish_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a reader of the latest complete master snapshot gets after a refresh."""
    wh, _ = enrich_run(spark, folder)
    return refresh.current_master(spark, wh, _master(spark, folder))


def staging_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table after replacing it with one snapshot date's parsed rows."""
    wh = Warehouse(work_dir(spark, "staging"))
    version, _ = refresh.stage(spark, _records(spark, folder, snapshot_date=DEFAULT_SNAPSHOT),
                               wh, {"snapshot_date": DEFAULT_SNAPSHOT})
    return snapshots.read(spark, wh.staging, version)


def initial_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first master built from the full snapshot into an empty table."""
    wh = Warehouse(work_dir(spark, "initial"))
    records = _records(spark, folder, snapshot_date=DEFAULT_SNAPSHOT)
    refresh.run_refresh(spark, records, wh, as_timestamp(DEFAULT_RUN_TS),
                        initial_master=refresh.empty_master(spark))
    return refresh.current_master(spark, wh)


def run_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines read (headers counted), staged, rejected and affected rows of a run."""
    records = _records(spark, folder, ["id"], snapshot_date=DEFAULT_SNAPSHOT)
    files = records.select("feed_file").distinct().count()
    _, result = enrich_run(spark, folder)
    row = (files, result.records + files, result.staged, result.rejected, result.affected)
    return spark.createDataFrame(
        [row], "files bigint, lines_read bigint, staged bigint, rejected bigint, "
               "affected bigint")


def repeat_feed_noop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same snapshot twice; report what the second run changed."""
    wh, first = enrich_run(spark, folder)
    schema = "failed boolean, second_updated bigint, second_inserted bigint"
    if first.status != "ok":
        return spark.createDataFrame([(True, None, None)], schema)
    _, second = enrich_run(spark, folder, run_ts=SECOND_RUN_TS, wh=wh)
    if second.status != "ok":
        return spark.createDataFrame([(True, None, None)], schema)
    return spark.createDataFrame([(False, second.updated, second.inserted)], schema)


def staging_resume_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the staging table a stopped run left behind into the master."""
    wh = Warehouse(work_dir(spark, "resume"))
    refresh.adopt_staging(spark, read_table(spark, folder, "airport_staging"), wh)
    result = refresh.resume_merge(spark, wh, as_timestamp(RESUME_RUN_TS),
                                  initial_master=_master(spark, folder))
    if result is None or result.status != "ok":
        return _failed_master(spark)
    return refresh.merged_master(spark, wh, result.master_version)


def feed_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    """The master after applying every landed feed file in snapshot order."""
    wh = Warehouse(work_dir(spark, "replay"))
    result = replay.replay(spark, read_table(spark, folder, "airport_feed"),
                           _master(spark, folder), wh, order="snapshot")
    return result.master(spark)


def near_miss_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Staged identifiers that differ from a master identifier only in case or spaces."""
    records = _records(spark, folder, ["id", "ident"])
    source = records.where(~ingest.key_rejected()).select(
        "feed_file", empty_to_null("ident").alias("identifier"))
    return duplicates.near_miss_keys(source, _master(spark, folder))


def master_change_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every master row version written while replaying all landed feed files."""
    wh = Warehouse(work_dir(spark, "change-log"))
    result = replay.replay(spark, read_table(spark, folder, "airport_feed"),
                           _master(spark, folder), wh, order="snapshot")
    return result.change_log(spark)

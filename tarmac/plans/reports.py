"""Reports on a refresh: what it changed, what it left behind, and the full directory.

Each job takes a session and the folder holding ``airport_feed`` and
``airport_master`` (or the weekly tables) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.operators import compare, identity, ingest, listings, merge
from tarmac.plans import refresh, replay
from tarmac.plans.jobs import DEFAULT_SNAPSHOT, airport_enrich_job
from tarmac.plans.refresh import Warehouse
from tarmac.session import work_dir
from tarmac.sources import snapshots
from tarmac.sources.feed import feed_records, read_table

#: Master columns that the directory keeps, and feed columns that it adds.
LISTED_COLUMNS = ("id", "identifier", "name", "latitude", "longitude", "city", "province", "country")
ADDED_COLUMNS = ("type", "elevation_ft", "continent", "scheduled_service", "gps_code", "iata_code", "local_code",
                 "home_link", "wikipedia_link", "keywords")


def latest_listings(feed: DataFrame) -> DataFrame:
    """Each identifier's last accepted feed record, typed, with its date as ``last_listed``.

    Records are ordered by snapshot date, landing time, file and line. All
    values come from the one record. Tasks keep one record for an identifier
    before the shuffle, so copies of re-sent files need no separate removal.
    """
    order = F.struct("snapshot_date", "landed_at", "feed_file", "line_no")
    record = F.struct(*ADDED_COLUMNS, F.col("snapshot_date").alias("last_listed"))
    last = feed.where(~ingest.key_rejected() & (F.col("ident") != "")).groupBy(
        F.col("ident").alias("identifier")).agg(F.max_by(record, order).alias("_record"))
    return last.select("identifier", "_record.*").select(
        "identifier", *[ingest.typed_column(c) for c in ADDED_COLUMNS], "last_listed")


def directory(master: DataFrame, feed: DataFrame) -> DataFrame:
    """Every master row with the values that only the feed carries, NULL if never listed."""
    master = master.select(*LISTED_COLUMNS)
    keyed = master.where("identifier is not null").join(latest_listings(feed), "identifier", "left")
    return keyed.select(*LISTED_COLUMNS, *ADDED_COLUMNS, "last_listed").unionByName(
        master.where("identifier is null"), allowMissingColumns=True)


def airport_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """The full airport directory from the master and all landed feed records."""
    return directory(read_table(spark, folder, "airport_master"), read_table(spark, folder, "airport_feed"))


def _merge_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, bool]:
    """The master, the first snapshot's source rows (stored once), and whether they may be merged."""
    records = feed_records(read_table(spark, folder, "airport_feed"), DEFAULT_SNAPSHOT, A.FEED_COLUMNS)
    path = work_dir(spark, "merge-source")
    source = A.normalize_source(ingest.typed_projection(records))
    source.write.parquet(path)
    source, master = spark.read.schema(source.schema).parquet(path), read_table(spark, folder, "airport_master")
    try:
        merge.check_cardinality(master, source)
    except merge.MergeCardinalityError:
        return master, source, False
    return master, source, True


def rekeyed_airports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airports that a full refresh inserts although the master has them under another identifier."""
    master, source, allowed = _merge_inputs(spark, folder)
    pairs = compare.rekeyed(merge.retained_rows(master, source), merge.new_rows(master, source))
    return pairs if allowed else pairs.limit(0)


def unresolved_differences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Master values that still differ from the feed after a full refresh."""
    master, source, allowed = _merge_inputs(spark, folder)
    rows = merge.unresolved_differences(master, source)
    return rows if allowed else rows.limit(0)


def snapshot_diff_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a replay of all feed files changed in the master."""
    wh, master = Warehouse(work_dir(spark, "snapshot-diff")), read_table(spark, folder, "airport_master")
    refresh.publish_if_none(spark, wh, master)
    first = snapshots.latest_version(spark, wh.master)
    replay.replay(spark, read_table(spark, folder, "airport_feed"), master, wh)
    return refresh.snapshot_diff(spark, wh, first, snapshots.latest_version(spark, wh.master))


def airport_crosswalk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows that describe an airport another row stands for, after a full refresh."""
    return identity.crosswalk(airport_enrich_job(spark, folder))


def airport_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every term of every airport in the directory."""
    return identity.lookup(airport_directory_job(spark, folder))


def feed_dropouts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airports that the weekly listings stopped naming."""
    return listings.dropouts(read_table(spark, folder, "weekly_feed"), read_table(spark, folder, "weekly_manifest"))

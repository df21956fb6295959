"""Comparing full listings of the feed that were delivered in pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_listings(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """snapshot_date and next_date of each listing of which every announced line has landed.

    ``next_date`` is the next whole listing's date, NULL for the last one.
    Listings are few: one row for each delivery date.
    """
    due = feed.join(manifest.select("feed_file", "records"), "feed_file").where("line_no between 1 and records")
    landed = due.select("feed_file", "line_no").distinct().groupBy("feed_file").agg(F.count(F.lit(1)).alias("landed"))
    whole = manifest.join(landed, "feed_file", "left").groupBy("snapshot_date").agg(
        F.bool_and(F.coalesce("landed", F.lit(0)) == F.col("records")).alias("whole")).where("whole")
    return whole.selectExpr("snapshot_date", "lead(snapshot_date) over (order by snapshot_date) as next_date")


def dropouts(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """ident, last_listed and missing_from for airports that one whole listing names and the next one does not.

    ``manifest`` gives each file's snapshot_date and number of records. Listings
    with a missing line are passed over, so an interrupted delivery drops no
    one. Copies of records and the order in which they landed make no
    difference; empty idents name nothing.
    """
    listings = F.broadcast(whole_listings(feed, manifest))
    named = feed.where("ident != ''").join(manifest.select("feed_file", "snapshot_date", "records"), "feed_file").where(
        "line_no between 1 and records").join(listings, "snapshot_date").select("ident", "snapshot_date", "next_date").distinct()
    later = named.select("ident", F.col("snapshot_date").alias("next_date"))
    return named.where("next_date is not null").join(later, ["ident", "next_date"], "left_anti").select(
        "ident", F.col("snapshot_date").alias("last_listed"), F.col("next_date").alias("missing_from"))

"""Which master rows describe one airport, and under which terms an airport is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import upper_text
from tarmac.operators.compare import rekeyed
from tarmac.session import work_dir

#: Directory columns whose value is one name or code of the airport.
TERM_COLUMNS = ("identifier", "name", "gps_code", "iata_code", "local_code")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _joined_groups(members: DataFrame) -> DataFrame:
    """id and label, equal for all ids that share a group or are linked by a chain of groups.

    Every pass gives each id the smallest label of its groups and then that
    label's own label, so long chains need few passes. Groups are aggregated,
    never gathered.
    """
    labels = _stored(members.select("id", F.col("id").alias("label")).distinct(), "labels")
    while True:
        lowest = members.join(labels, "id").groupBy("group").agg(F.min("label").alias("label"))
        near = members.join(lowest, "group").groupBy("id").agg(F.min("label").alias("label"))
        onward = near.select(F.col("id").alias("label"), F.col("label").alias("next"))
        after = _stored(near.join(onward, "label").select("id", F.col("next").alias("label")), "labels")
        if after.join(labels, ["id", "label"], "left_anti").isEmpty():
            return after
        labels = after


def crosswalk(merged: DataFrame, max_km: float = 1.0) -> DataFrame:
    """id, identifier, kept_id and kept_identifier for each master row that another one replaces.

    ``merged`` is a master with its ``action`` column. Rows are one airport if
    their identifiers are equal but for case and outer spaces, if one was
    inserted under a new identifier while the other got no update (same name,
    at most ``max_km`` apart), or if a chain of such rows joins them. The
    lowest id is kept; of rows that are all new, the lowest identifier.
    """
    spelt = merged.select("id", F.concat(F.lit("="), upper_text(F.trim("identifier"))).alias("group")).where("length(group) > 1")
    inserted = merged.where("action = 'insert'").select(F.col("id").alias("identifier"), "name", "latitude", "longitude")
    pairs = _stored(rekeyed(merged.where("action = 'retained'"), inserted, max_km).select("id", "new_identifier"), "pairs")
    members = spelt.unionByName(pairs.select("id", F.concat(F.lit("#"), "new_identifier").alias("group"))).unionByName(
        pairs.select(F.col("new_identifier").alias("id"), F.concat(F.lit("#"), "new_identifier").alias("group")).distinct())
    shared = members.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group")
    labels = _joined_groups(_stored(members.join(shared, "group", "left_semi").select("id", "group"), "groups"))

    new = F.col("action") == "insert"
    rows = merged.select("id", "identifier", "action").join(labels, "id")
    kept = rows.groupBy("label").agg(F.min(F.struct(
        new.alias("new"), (new & F.col("identifier").isNull()).alias("unnamed"), F.when(new, F.col("identifier")).alias("order"), "id",
        "identifier")).alias("kept"))
    return rows.join(kept, "label").where("id != kept.id").select(
        "id", "identifier", F.col("kept.id").alias("kept_id"), F.col("kept.identifier").alias("kept_identifier"))


def lookup(directory: DataFrame) -> DataFrame:
    """term, id and airports: every code, name and alias of a directory row, and how many rows have the term.

    Terms are trimmed of outer spaces and upper-cased; ``keywords`` holds
    aliases between commas. Empty terms and NULLs do not count.
    """
    given = F.array_compact(F.concat(F.array(*TERM_COLUMNS), F.coalesce(F.split("keywords", ","), F.array().cast("array<string>"))))
    terms = directory.select("id", F.explode(given).alias("term")).select(
        upper_text(F.trim("term")).alias("term"), "id").where("term != ''").distinct()
    return terms.join(terms.groupBy("term").agg(F.count(F.lit(1)).alias("airports")), "term")

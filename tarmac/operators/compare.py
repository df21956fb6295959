"""Comparing masters: what changed between two, and which rows look like one airport twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import upper_text

EARTH_RADIUS_KM = 6371.0088


def diff(before: DataFrame, after: DataFrame, id_column: str = "id", key: str = "identifier") -> DataFrame:
    """Rows added to or removed from a table, and each value that changed.

    Rows pair by id. Values compare exactly; NULL equals only NULL. Numbers
    and times stand in their own columns, everything else as text. A column
    that only one table has counts as NULL in the other.
    """
    fields = {f.name: f.dataType for f in (*before.schema.fields, *after.schema.fields) if f.name != id_column}
    sides = []
    for table, side in ((before, "old"), (after, "new")):
        values = [(F.col(c) if c in table.columns else F.lit(None)).cast(t).alias(c) for c, t in fields.items()]
        sides.append(table.select(id_column, F.struct(*values).alias(side)))
    old, new = F.col("old"), F.col("new")

    def entry(name: str | None) -> Column:
        dtype = fields.get(name)
        kind = ("number" if isinstance(dtype, T.NumericType)
                else "time" if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)) else "text")
        columns = [F.lit(name).cast("string").alias("column_name")]
        for slot, slot_type in (("text", "string"), ("number", "double"), ("time", "timestamp_ntz")):
            for side, row in (("old", old), ("new", new)):
                value = row[name] if name and slot == kind else F.lit(None)
                columns.append(value.cast(slot_type).alias(f"{side}_{slot}"))
        return F.struct(*columns)

    changed = F.array_compact(F.array(*[
        F.when(~old[name].eqNullSafe(new[name]), entry(name)) for name in fields]))
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    return (sides[0].join(sides[1], id_column, "full")
            .select(id_column, F.when(new.isNull(), old[key]).otherwise(new[key]).alias(key), change.alias("change"),
                    F.explode(F.when(old.isNull() | new.isNull(), F.array(entry(None))).otherwise(changed)).alias("c"))
            .select(id_column, key, "change", "c.*"))


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the points ``<a>_latitude``, ``<a>_longitude`` and b's."""
    lat = {side: F.radians(f"{side}_latitude") for side in (a, b)}
    half_lat = (lat[b] - lat[a]) / 2
    half_lon = (F.radians(f"{b}_longitude") - F.radians(f"{a}_longitude")) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(lat[a]) * F.cos(lat[b]) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _position(side: str) -> dict[str, Column]:
    """The point in kilometres from the centre of the Earth, along three axes."""
    lat, lon = F.radians(f"{side}_latitude"), F.radians(f"{side}_longitude")
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
            "z": F.sin(lat) * EARTH_RADIUS_KM}


def rekeyed(retained: DataFrame, inserted: DataFrame, max_km: float = 1.0) -> DataFrame:
    """Pairs of a retained and an inserted row with the same name, at most ``max_km`` apart.

    Such a pair is probably one airport that the feed now lists under a new
    identifier. Names are compared in upper case. The join is on the name and
    on a cube of space twice ``max_km`` wide, so a name that many airports
    share is not compared with itself throughout; a retained row looks into
    the at most eight cubes that its surroundings touch. Rows without a name
    or a coordinate pair with nothing.
    """
    if max_km <= 0:
        raise ValueError("max_km must be positive")
    reach, width = max_km * 1.001, max_km * 2.002

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.where("name is not null and latitude is not null and longitude is not null").select(
            *[F.col(c).alias(f"{name}_{c}") for c in rows.columns if c != "name"],
            upper_text("name").alias("_name"), F.col("name").alias(f"{name}_name"))

    old, new = side(retained.select("id", "identifier", "name", "latitude", "longitude"), "old"), side(
        inserted.select("identifier", "name", "latitude", "longitude"), "new")
    for axis, at in _position("old").items():
        old = old.withColumn(axis, F.explode(F.sequence(
            F.floor((at - reach) / width), F.floor((at + reach) / width))))
    for axis, at in _position("new").items():
        new = new.withColumn(axis, F.floor(at / width))
    return (old.join(new, ["_name", "x", "y", "z"]).withColumn("distance_km", _distance_km("old", "new"))
            .where(F.col("distance_km") <= max_km)
            .select(F.col("old_id").alias("id"), "old_identifier", "new_identifier",
                    F.col("new_name").alias("name"), "distance_km"))

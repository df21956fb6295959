"""Airport reference data: the only module that knows the airport columns.

Everything else in the library works from the layouts defined here: which
feed fields are integers, decimals or text, which master column is the
natural key, and which master attributes the change test tracks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import empty_to_null, province_from_region, upper_text

# The 18 feed columns, in the order of the delivered files' standard header.
FEED_COLUMNS = (
    "id", "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft",
    "continent", "iso_country", "iso_region", "municipality", "scheduled_service",
    "gps_code", "iata_code", "local_code", "home_link", "wikipedia_link", "keywords",
)
# Feed fields parsed as integers and as decimals; all other fields are text.
INT_COLUMNS = ("id", "elevation_ft")
DOUBLE_COLUMNS = ("latitude_deg", "longitude_deg")
# The field whose failure to parse drops the whole record.
RECORD_KEY = "id"
TEXT_COLUMNS = tuple(c for c in FEED_COLUMNS if c not in INT_COLUMNS + DOUBLE_COLUMNS)
# Numeric fields that only raise a warning when their text does not parse.
WARN_INT_COLUMNS = tuple(c for c in INT_COLUMNS if c != RECORD_KEY)


def _feed_type(name: str) -> T.DataType:
    if name in INT_COLUMNS:
        return T.LongType()
    if name in DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


STAGING_SCHEMA = T.StructType([T.StructField(c, _feed_type(c), True) for c in FEED_COLUMNS])

MASTER_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("identifier", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("province", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("created", T.TimestampNTZType(), True),
    T.StructField("modified", T.TimestampNTZType(), True),
    T.StructField("version", T.LongType(), True),
])
MASTER_COLUMNS = tuple(f.name for f in MASTER_SCHEMA.fields)


@dataclass(frozen=True)
class MergeSpec:
    """How source rows meet master rows.

    ``key`` is matched by plain equality (case and spaces count, NULL matches
    nothing). ``text_columns`` compare with a NULL master value read as one
    space; ``number_columns`` compare exactly. ``source_id`` names the source
    row's own id, carried for reports and as the last tie-breaker when new
    rows are numbered.
    """

    key: str = "identifier"
    text_columns: tuple = ("name", "city", "province", "country")
    number_columns: tuple = ("latitude", "longitude")
    source_id: str = "s_id"
    id_column: str = "id"
    created: str = "created"
    modified: str = "modified"
    version: str = "version"

    @property
    def tracked(self) -> tuple:
        return self.text_columns + self.number_columns

    @property
    def insert_order(self) -> tuple:
        """Columns that fix the order in which new rows receive ids."""
        return (self.key, "name", "latitude", "longitude", "city", "province",
                "country", self.source_id)


AIRPORT_MERGE = MergeSpec()

# Normalised source columns, in output order.
SOURCE_COLUMNS = ("s_id", "identifier", "name", "latitude", "longitude", "city",
                  "province", "country")


def normalize_source(staging: DataFrame, keep=()) -> DataFrame:
    """Map staging rows to the master's key and six tracked attributes.

    One row per staging row, repeats kept. Empty text counts as NULL first.
    ``identifier`` is ``ident`` unchanged; name, city (``municipality``) and
    country (``iso_country``) are upper-cased one character at a time;
    province is the upper-cased region without its country prefix, cut by
    length; coordinates pass through. ``keep`` lists staging columns to carry
    in front (for example the feed file of each row).
    """
    country = empty_to_null("iso_country")
    return staging.select(
        *keep,
        F.col("id").alias("s_id"),
        empty_to_null("ident").alias("identifier"),
        upper_text(empty_to_null("name")).alias("name"),
        F.col("latitude_deg").alias("latitude"),
        F.col("longitude_deg").alias("longitude"),
        upper_text(empty_to_null("municipality")).alias("city"),
        province_from_region("iso_region", "iso_country").alias("province"),
        upper_text(country).alias("country"),
    )

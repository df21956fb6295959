"""Typed ingest of feed records: projection, rejects, diagnostics, counts.

All steps are column expressions over the records, so scan, parse, filter
and project run as one pipelined stage; only the per-file counts aggregate
(with a map-side partial aggregate, so a huge file costs one row per task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.functions import (double_warning, empty_to_null, int_warning, parse_double,
                              parse_int)


def typed_column(name: str):
    """A feed field parsed to its type; NULL when it is empty or does not parse."""
    if name in A.INT_COLUMNS:
        return parse_int(name).alias(name)
    if name in A.DOUBLE_COLUMNS:
        return parse_double(name).alias(name)
    return empty_to_null(name).alias(name)


def key_rejected():
    """True for a record whose key field does not parse as an integer."""
    return parse_int(A.RECORD_KEY).isNull()


def typed_projection(records: DataFrame, keep=("feed_file", "line_no")) -> DataFrame:
    """Typed staging rows of the records whose id parses; others are dropped.

    ``keep`` lists record columns to carry in front of the 18 typed columns.
    Integers and decimals parse strictly (NULL when they do not), and empty
    text becomes NULL. Each row depends only on its own record.
    """
    keep = [c for c in keep if c in records.columns]
    return (records
            .where(~key_rejected())
            .select(*keep, *[typed_column(c) for c in A.FEED_COLUMNS]))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records dropped because their id is not an integer, fields as given."""
    return (records.where(key_rejected())
            .select("feed_file", "line_no", F.col(A.RECORD_KEY).alias("raw_id"), "ident"))


def warnings_per_record():
    """Number of non-empty numeric fields that fail to parse in one record."""
    flags = [int_warning(c) for c in A.WARN_INT_COLUMNS] + \
            [double_warning(c) for c in A.DOUBLE_COLUMNS]
    total = F.lit(0)
    for flag in flags:
        total = total + flag.cast("int")
    return total


def parse_diagnostics(records: DataFrame, keep=()) -> DataFrame:
    """One row per rejected record and per numeric field set to NULL.

    A rejected record gives ``column_name = 'id'``, ``action = 'rejected'``
    and its other fields are not examined. In a kept record, each of the
    decimal and non-key integer fields whose text is non-empty but does not
    parse gives ``action = 'nulled'``. Built as one array of optional
    structs per record and exploded, so the records are read once.
    """
    rejected = key_rejected()
    entries = [F.when(rejected, F.struct(F.lit(A.RECORD_KEY).alias("column_name"),
                                          F.col(A.RECORD_KEY).alias("raw_value"),
                                          F.lit("rejected").alias("action")))]
    for name in A.DOUBLE_COLUMNS + A.WARN_INT_COLUMNS:
        bad = double_warning(name) if name in A.DOUBLE_COLUMNS else int_warning(name)
        entries.append(F.when(~rejected & bad,
                              F.struct(F.lit(name).alias("column_name"),
                                       F.col(name).alias("raw_value"),
                                       F.lit("nulled").alias("action"))))
    keep = list(keep)
    return (records
            .select("feed_file", "line_no", "ident", *keep,
                    F.explode(F.array_compact(F.array(*entries))).alias("d"))
            .select("feed_file", "line_no", "d.column_name", "ident", "d.raw_value",
                    "d.action", *keep))


def load_counts(records: DataFrame, keys=("feed_file",)) -> DataFrame:
    """Per file: records, rejected, staged and field warnings.

    ``records`` must already hold each record once. Warnings count fields,
    and only in records that were not rejected. records = rejected + staged.
    """
    rejected = key_rejected()
    return (records
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(rejected).alias("rejected"),
                 F.sum(F.when(~rejected, warnings_per_record()).otherwise(0))
                 .cast("long").alias("warnings"))
            .select(*keys, "records", "rejected",
                    (F.col("records") - F.col("rejected")).alias("staged"), "warnings"))

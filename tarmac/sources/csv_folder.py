"""Folders of delivered CSV files of any size, read by many tasks at once.

Spark's text source cuts a file at line ends and hands its byte ranges to
different tasks. A line break may also stand inside a quoted field, so a range
alone cannot tell where a record starts. Each range is therefore stored in
pieces, with the parity of its quotes and the number of records that begin in it
for either state at its start. Running sums of these small figures over a file
give each piece its true state and the number of its first record, and all pieces
are parsed independently. Only records that cross a piece's edge are put
together afterwards.

The rules for fields, quotes and blank lines, and the reasons for which a file is
refused, are those of :mod:`tarmac.sources.csv_files`. A carriage return at the
very end of a file counts as part of its line end. A record of more than
``LONGEST_RECORD`` bytes, which no row could hold, refuses its file as
``bad_quote``: a quote that is never closed looks like that.

Files are named by their path below the folder, so equal names in different
subfolders stay apart.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tarmac.session import work_dir
from tarmac.sources.csv_files import CsvError, split_plain_lines
from tarmac.sources.snapshots import filesystem

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 4 << 20
LONGEST_RECORD = 1 << 30

_PIECES = "file_name string, range_start bigint, text binary, odd int, begun_outside bigint, begun_inside bigint"
_PARSED = ("file_name string, record_no bigint, fields array<string>, width int, reason string, "
           "piece bigint, part string")


@dataclass(frozen=True)
class CsvFolder:
    """``records``: file_name, record_no (0 is the header), fields, of every file.

    ``files``: one row per file with its ``header``, number of data ``records``
    and, if it does not parse, the ``reason``.
    """

    records: DataFrame
    files: DataFrame


def _root(spark: SparkSession, path: str) -> str:
    fs, folder = filesystem(spark, path)
    return fs.makeQualified(folder).toUri().getPath().rstrip("/") + "/"


def _below(path: Column, root: str) -> Column:
    """A file's path below ``root``, from its full address."""
    plain = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.substring(plain, len(root) + 1, 1 << 30)


def landing_times(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` and ``landed_at`` (time of last change) of the files in a folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(_below(F.col("path"), _root(spark, path)).alias("file_name"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"))


def _empty_files(spark: SparkSession, path: str) -> list[str]:
    """Names of files without a byte, which Spark's file sources leave out."""
    fs, folder = filesystem(spark, path)
    root, names, listing = _root(spark, path), [], fs.listFiles(folder, True)
    while listing.hasNext():
        status = listing.next()
        if status.getLen() == 0 and not status.getPath().getName().startswith(("_", ".")):
            names.append(status.getPath().toUri().getPath()[len(root):])
    return names


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join neighbouring lines of a range into pieces and count their quotes and records."""
    for batch in batches:
        sizes = batch["line"].map(len).to_numpy().cumsum() // PIECE_BYTES
        rows = []
        for (name, start, _), lines in batch.groupby(["file_name", "range_start", sizes], sort=False)["line"]:
            quotes = np.array([line.count(b'"') for line in lines])
            inside = (quotes.cumsum() - quotes) % 2 == 1
            filled = np.array([line not in (b"", b"\r") for line in lines])
            rows.append((name, start, b"\n".join(lines), int(quotes.sum() % 2),
                         int((filled & ~inside).sum()), int((filled & inside).sum())))
        yield pd.DataFrame(rows, columns=["file_name", "range_start", "text", "odd", "begun_outside", "begun_inside"])


def parse_piece(text: str, inside: bool) -> tuple[str | None, list[list[str]], str | None]:
    """What a piece holds: the rest of an earlier record, whole records, and an unfinished one.

    ``inside`` says that the piece starts within a quoted field. The outer two are
    None where there is no such part. Raises :class:`CsvError` for a stray quote.
    """
    head = tail = None
    if inside or text.count('"') % 2:
        lines = text.split("\n")
        odd = [i for i, line in enumerate(lines) if line.count('"') % 2]
        if inside:
            cut = odd[0] + 1 if odd else len(lines)
            head, lines, odd = "\n".join(lines[:cut]), lines[cut:], [i - cut for i in odd[1:]]
        if len(odd) % 2:
            tail, lines = "\n".join(lines[odd[-1]:]), lines[:odd[-1]]
        text = "\n".join(lines)
    return head, split_plain_lines(text), tail


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_name", "record_no", "fields", "width", "reason", "piece", "part"]
    for batch in batches:
        for row in batch.itertuples():
            name, first, out = row.file_name, row.first_record, []
            try:
                text = bytes(row.text).decode("utf-8").removesuffix("\r").replace("\r\n", "\n")
                head, records, tail = parse_piece(text, row.inside)
            except UnicodeDecodeError:
                out.append((name, None, None, None, "encoding", None, None))
            except CsvError as err:
                out.append((name, None, None, None, err.reason, None, None))
            else:
                out.extend((name, first + i, r, len(r), None, None, None) for i, r in enumerate(records))
                for number, part in ((first - 1, head), (first + len(records), tail)):
                    if part is not None:
                        out.append((name, number, None, None, None, row.piece, part))
            if out:
                yield pd.DataFrame(out, columns=columns).astype(
                    {"record_no": "Int64", "width": "Int32", "piece": "Int64"})


@F.pandas_udf(ArrayType(StringType()))
def _whole_record(text: pd.Series) -> pd.Series:
    """The fields of one record's text; NULL if a quote is out of place.

    Text that is not exactly one record is the rest of one whose start lies in a
    piece with such a quote.
    """
    def fields(value):
        try:
            records = split_plain_lines(value)
        except CsvError:
            return None
        return records[0] if len(records) == 1 else None
    return text.map(fields)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _joined_parts(parsed: DataFrame) -> DataFrame:
    """Records that cross the edges of pieces, from their parts in order."""
    key = ["file_name", "record_no"]
    parts = parsed.where("part is not null")
    sizes = parts.groupBy(key).agg(F.sum(F.octet_length("part")).alias("record_bytes"))
    fits = F.col("record_bytes") <= LONGEST_RECORD
    texts = (parts.join(sizes.where(fits).select(key), key, "left_semi").groupBy(key)
             .agg(F.sort_array(F.collect_list(F.struct("piece", "part"))).alias("parts"))
             .withColumn("fields", _whole_record(F.array_join("parts.part", "\n"))))
    return texts.select(*key, "fields").unionByName(
        sizes.where(~fits).select(*key, F.lit(None).cast("array<string>").alias("fields"))).select(
        *key, "fields", F.when(F.col("fields").isNotNull(), F.size("fields")).alias("width"),
        F.when(F.col("fields").isNull(), "bad_quote").alias("reason"))


def read_folder(spark: SparkSession, path: str) -> CsvFolder:
    """Read and parse every file below ``path`` once; the results are stored tables.

    The first table is a copy of the files' text, so a file that is replaced
    during the read cannot give a mixture of both. The figures of the pieces take
    some ten bytes for each piece; Spark sends them to all tasks while their
    stored size allows that, and shuffles beyond it.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
        F.col("_metadata.file_block_start").alias("range_start"), F.col("value").cast("binary").alias("line"))
    named = lines.select(_below(F.col("path"), _root(spark, path)).alias("file_name"), "range_start", "line")
    pieces = _stored(named.mapInPandas(_cut, _PIECES).withColumn("piece", F.monotonically_increasing_id()),
                     "csv-pieces")

    before = Window.partitionBy("file_name").orderBy("range_start", "piece").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("inside"), F.col("begun_inside")).otherwise(F.col("begun_outside"))
    places = _stored(
        pieces.withColumn("inside", F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1)
        .withColumn("first_record", F.coalesce(F.sum(begun).over(before), F.lit(0)))
        .select("piece", "inside", "first_record"), "csv-places")
    parsed = _stored(pieces.select("file_name", "piece", "text").join(places, "piece").mapInPandas(_parse, _PARSED),
                     "csv-parsed")

    columns = ["file_name", "record_no", "fields", "width", "reason"]
    crossing = _stored(_joined_parts(parsed), "csv-crossing")
    records = parsed.where("part is null").select(columns).unionByName(crossing.select(columns))
    names = pieces.select("file_name").distinct().unionByName(
        spark.createDataFrame([(name,) for name in _empty_files(spark, path)], "file_name string"))
    figures = records.groupBy("file_name").agg(
        F.max(F.col("reason") == "encoding").alias("undecodable"), F.max(F.col("reason") == "bad_quote").alias("misquoted"),
        F.min("width").alias("narrowest"), F.max("width").alias("widest"), F.count("record_no").alias("found"))
    headers = records.where("record_no = 0").select("file_name", F.col("fields").alias("header"))
    files = names.join(figures, "file_name", "left").join(headers, "file_name", "left").select(
        "file_name", "header", (F.col("found") - 1).alias("records"),
        F.when(F.col("undecodable"), "encoding").when(F.col("misquoted"), "bad_quote")
        .when(F.col("found").isNull(), "empty").when(F.col("narrowest") < F.col("widest"), "field_count").alias("reason"))
    return CsvFolder(records.where("reason is null").select("file_name", "record_no", "fields"),
                     _stored(files, "csv-files"))


def scan_records(folder: CsvFolder) -> DataFrame:
    """Every record of every file that parses; the header is record 0."""
    return folder.records.join(folder.files.where("reason is null").select("file_name"), "file_name", "left_semi")


def _names(columns) -> Column:
    return F.array(*[F.lit(c) for c in columns]).cast("array<string>")


def validate_files(folder: CsvFolder, required=()) -> DataFrame:
    """One row per file: ``ok`` with its data record count, or ``failed`` with a reason."""
    missing = F.size(F.array_except(_names(required), "header")) > 0
    return folder.files.withColumn("reason", F.coalesce("reason", F.when(missing, "missing_header"))).select(
        "file_name", F.when(F.col("reason").isNull(), "ok").otherwise("failed").alias("status"), "reason",
        F.when(F.col("reason").isNull(), F.col("records")).alias("records"))


def bind_headers(folder: CsvFolder, required=()) -> DataFrame:
    """Per file that parses, each header name's last position, plus absent required names."""
    files = folder.files.where("reason is null")
    found = files.select("file_name", F.posexplode("header").alias("position", "column_name"))
    absent = files.select("file_name", F.lit(None).cast("int").alias("position"),
                          F.explode(F.array_except(_names(required), "header")).alias("column_name"))
    return found.unionByName(absent).groupBy("file_name", "column_name").agg(F.max("position").alias("position")).select(
        "file_name", "column_name", "position", F.array_contains(_names(required), F.col("column_name")).alias("required"))


def bound_records(folder: CsvFolder, columns) -> DataFrame:
    """Data records of loadable files with ``columns`` taken by header name.

    The last of a repeated header wins and unknown columns are ignored.
    Files that fail validation give no rows.
    """
    last = [F.size("header") - F.array_position(F.reverse("header"), F.lit(c)) for c in columns]
    files = folder.files.where(F.col("reason").isNull() & (F.size(F.array_except(_names(columns), "header")) == 0)).select(
        "file_name", F.array(*[p.cast("int") for p in last]).alias("places"))
    return folder.records.where("record_no > 0").join(files, "file_name").select(
        "file_name", "record_no", *[F.col("fields")[F.col("places")[i]].alias(c) for i, c in enumerate(columns)])

"""Immutable, numbered table snapshots that readers see all at once.

Parquet has no ``MERGE`` and overwriting a path that the same plan reads
destroys the input, so every publish writes a new folder::

    <root>/v=000001/data/...        Parquet files of snapshot 1
    <root>/v=000001/_COMMITTED      written last, holds the run's metadata

A snapshot counts only once its ``_COMMITTED`` marker exists, and the marker
is written only after Spark has committed every data file. A write that
fails part way leaves a folder without a marker, which readers skip, so
they keep getting the previous snapshot whole. Earlier snapshots stay
readable by number. One writer per root is assumed.

Several runs may be written at once. Then the last one's folder holds the whole
table and, in ``touched``, every touched row with the list of its states, each
with the number of the run that left it so. The runs before it have a marker
only, and are put together from these two when read.

Folders are listed and markers written through the Hadoop file system API,
so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"
_VERSION_DIR = re.compile(r"^v=(\d+)$")


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Create a small file; fails if it already exists, unless it may be replaced."""
    fs, hpath = filesystem(spark, path)
    stream = fs.create(hpath, replace)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = filesystem(spark, path)
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def _versions(spark: SparkSession, root: str) -> list[int]:
    """All snapshot numbers under ``root``, committed or not."""
    fs, hroot = filesystem(spark, root)
    if not fs.exists(hroot):
        return []
    found = ((_VERSION_DIR.match(status.getPath().getName()), status) for status in fs.listStatus(hroot))
    return sorted(int(match.group(1)) for match, status in found if match and status.isDirectory())


def snapshot_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:06d}"


def _committed(spark: SparkSession, root: str, version: int) -> bool:
    return exists(spark, f"{snapshot_path(root, version)}/{MARKER}")


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return [v for v in _versions(spark, root) if _committed(spark, root, v)]


def latest_version(spark: SparkSession, root: str):
    """The newest committed snapshot's number, or None; older markers are not looked at."""
    return next((v for v in reversed(_versions(spark, root)) if _committed(spark, root, v)), None)


def metadata(spark: SparkSession, root: str, version: int) -> dict:
    return json.loads(read_text(spark, f"{snapshot_path(root, version)}/{MARKER}"))


def publish(df: DataFrame, root: str, meta: dict | None = None,
            partitions: int | None = None, late_meta=None) -> int:
    """Write ``df`` as the next snapshot under ``root`` and return its number.

    The number is one above every folder present, committed or not, so a
    half-written folder of a failed run is never reused or read.
    ``late_meta`` is called after the data is written and its result added to
    the commit marker (for figures observed during the write).
    """
    spark = df.sparkSession
    (version,) = next_versions(spark, root, 1)
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(_data(root, version))
    extra = late_meta() if late_meta is not None else {}
    commit(spark, root, version, {"columns": df.columns, **(meta or {}), **extra})
    return version


def next_versions(spark: SparkSession, root: str, n: int) -> list[int]:
    """The next ``n`` free snapshot numbers."""
    taken = _versions(spark, root)
    first = taken[-1] + 1 if taken else 1
    return list(range(first, first + n))


def commit(spark: SparkSession, root: str, version: int, meta: dict) -> None:
    """Write a snapshot's marker, which makes it visible."""
    write_text(spark, f"{snapshot_path(root, version)}/{MARKER}", json.dumps({"version": version, **meta}, default=str, sort_keys=True))


def write_touched(rows: DataFrame, root: str, last: int) -> DataFrame:
    """Write the rows that several runs touched, of which ``last`` is the final one, and read them back.

    ``states`` lists what a row held after every run that touched it, in order,
    each with ``run``, the snapshot number; before them stands what it held at
    first (``run`` 0), unless a run brought it. Nothing is visible yet.
    """
    rows.write.mode("errorifexists").parquet(_touched(root, last))
    return rows.sparkSession.read.schema(rows.schema).parquet(_touched(root, last))


def write_last(table: DataFrame, root: str, last: int) -> None:
    """Write the whole table after the final one of several runs; nothing is visible yet."""
    table.write.mode("errorifexists").parquet(_data(root, last))


def read(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The given snapshot, or the latest committed one."""
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no committed snapshot under {root}")
    elif not _committed(spark, root, version):
        raise FileNotFoundError(f"snapshot {version} under {root} is not committed")
    marker = metadata(spark, root, version)
    last = marker.get("states_in", version)
    table = spark.read.parquet(_data(root, last))
    if last == version:
        return table
    # Rows that some run touched as they were at the time, if they were there; all others as they are.
    row_id, columns = marker["row_id"], table.columns
    touched = spark.read.parquet(_touched(root, last))
    then = _with_state(touched.withColumn("state", F.expr(f"try_element_at(filter(states, s -> s.run <= {int(version)}), -1)")).where(
        "state is not null"))
    acted = F.when(F.col("run") == version, F.col("action")).otherwise("retained")
    return table.join(touched.select(row_id), row_id, "left_anti").select(*columns).withColumn(
        "action", F.lit("retained")).unionByName(then.withColumn("action", acted).select(*columns))


def _with_state(rows: DataFrame) -> DataFrame:
    return rows.select(*[c for c in rows.columns if c not in ("states", "state")], "state.*")


def read_states(spark: SparkSession, root: str, last: int) -> DataFrame:
    """All states of the rows touched by the runs that ended in snapshot ``last``."""
    return _with_state(spark.read.parquet(_touched(root, last)).withColumn("state", F.explode("states")))


def _data(root: str, version: int) -> str:
    return f"{snapshot_path(root, version)}/data"


def _touched(root: str, version: int) -> str:
    return f"{snapshot_path(root, version)}/touched"


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Full paths of the files directly inside ``folder`` (none if it is missing)."""
    fs, path = filesystem(spark, folder)
    if not fs.exists(path):
        return []
    return [s.getPath().toString() for s in fs.listStatus(path) if s.isFile()]

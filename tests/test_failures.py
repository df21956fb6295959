"""Failures leave the published master readable and unchanged.

File contents and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.plans import csv_refresh, refresh
from tarmac.plans.refresh import Warehouse
from tarmac.sources import snapshots
from tests.conftest import as_bag

TS = dt.datetime(2020, 1, 1)
HEADER = ",".join(A.FEED_COLUMNS)


def _records(spark, rows):
    values = []
    for line, (fid, ident, name) in enumerate(rows, start=1):
        v = {c: "" for c in A.FEED_COLUMNS}
        v.update(id=fid, ident=ident, name=name, latitude_deg="1.0", longitude_deg="2.0")
        values.append(("f.csv", line, *[v[c] for c in A.FEED_COLUMNS]))
    schema = "feed_file string, line_no bigint, " + ", ".join(f"`{c}` string"
                                                              for c in A.FEED_COLUMNS)
    return spark.createDataFrame(values, schema)


def _master(spark):
    return spark.createDataFrame([(1, "K", "OLD", 1.0, 2.0, None, None, None, TS, TS, 0)],
                                 A.MASTER_SCHEMA)


def test_refused_merge_publishes_nothing(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    first = refresh.run_refresh(spark, _records(spark, [("1", "K", "New")]), wh,
                                "2024-01-01 00:00:00", initial_master=_master(spark))
    assert first.status == "ok" and first.updated == 1
    before = sorted(map(tuple, refresh.merged_master(spark, wh).collect()))
    second = refresh.run_refresh(spark, _records(spark, [("1", "K", "A"), ("2", "K", "B")]),
                                 wh, "2024-01-02 00:00:00")
    assert second.status == "failed" and second.failed_keys == ["K"]
    refused = snapshots.read(spark, wh.refused, second.refused_version).collect()
    assert [(r["identifier"], r["target_rows"], r["source_rows"]) for r in refused] == \
        [("K", 1, 2)]
    assert snapshots.latest_version(spark, wh.master) == first.master_version
    assert sorted(map(tuple, refresh.merged_master(spark, wh).collect())) == before
    # The stopped run left its staging behind; nothing marks it merged.
    assert refresh.pending_staging(spark, wh) == second.staging_version


def test_interrupted_publish_is_invisible(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    refresh.run_refresh(spark, _records(spark, [("1", "K", "New")]), wh,
                        "2024-01-01 00:00:00", initial_master=_master(spark))
    before = sorted(map(tuple, refresh.current_master(spark, wh).collect()))
    broken = refresh.current_master(spark, wh).withColumn(
        "id", F.expr("assert_true(id < 0, 'made-up failure for the test') IS NULL").cast("long"))
    with pytest.raises(Exception):
        snapshots.publish(broken, wh.master)
    assert sorted(map(tuple, refresh.current_master(spark, wh).collect())) == before


def test_bad_csv_files_change_nothing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    good = {c: "" for c in A.FEED_COLUMNS}
    good.update(id="5", ident="K", name="Renamed", latitude_deg="1.0", longitude_deg="2.0")
    files = {
        "a_bad_quote.csv": HEADER + '\n"x"y' + "," * (len(A.FEED_COLUMNS) - 1) + "\n",
        "b_missing.csv": HEADER.replace("name,", "") + "\n",
        "c_good.csv": HEADER + "\n" + ",".join(good[c] for c in A.FEED_COLUMNS) + "\n",
    }
    for name, text in files.items():
        with open(os.path.join(landing, name), "w", encoding="utf-8") as out:
            out.write(text)
    landed = spark.createDataFrame(
        [(n, dt.datetime(2024, 1, 1, i)) for i, n in enumerate(sorted(files))],
        "file_name string, landed_at timestamp_ntz")
    wh = Warehouse(os.path.join(scratch, "wh"))
    result = csv_refresh.csv_replay(spark, landing, landed, _master(spark), wh)
    assert [r.label for r in result.runs] == ["c_good.csv"]
    quarantined = {r["file_name"]: r["reason"] for r in
                   snapshots.read(spark, csv_refresh.quarantine_root(wh))
                   .where("status = 'failed'").collect()}
    assert quarantined == {"a_bad_quote.csv": "bad_quote", "b_missing.csv": "missing_header"}
    rows = result.master(spark).collect()
    assert [(r["name"], r["action"], r["modified"]) for r in rows] == [
        ("RENAMED", "update", dt.datetime(2024, 1, 1, 2))]


def test_all_refused_keys_are_counted_and_stored(spark, scratch):
    keys = [f"K{i:03d}" for i in range(250)]
    master = spark.createDataFrame([(i, k, "OLD", 1.0, 2.0, None, None, None, TS, TS, 0) for i, k in enumerate(keys)],
                                   A.MASTER_SCHEMA)
    rows = [(str(i), k, name) for i, k in enumerate(keys) for name in ("A", "B")]
    wh = Warehouse(os.path.join(scratch, "wh"))
    result = refresh.run_refresh(spark, _records(spark, rows), wh, "2024-01-01 00:00:00", initial_master=master)
    assert result.refused_keys == 250 and result.failed_keys == keys[:100]
    assert snapshots.read(spark, wh.refused, result.refused_version).count() == 250


def test_extra_master_columns_outlive_runs(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    master = _master(spark).withColumn("note", F.lit("keep me"))
    for day, name in ((1, "New"), (2, "Newer")):
        refresh.run_refresh(spark, _records(spark, [("1", "K", name), ("2", f"N{day}", "X")]), wh,
                            f"2024-01-0{day} 00:00:00", initial_master=master)
    notes = {r["identifier"]: r["note"] for r in refresh.merged_master(spark, wh).collect()}
    assert notes == {"K": "keep me", "N1": None, "N2": None}


def test_csv_refresh_again_takes_only_new_files(spark, scratch):
    wh, landing = Warehouse(os.path.join(scratch, "wh")), os.path.join(scratch, "landing")
    os.makedirs(landing)
    values = dict.fromkeys(A.FEED_COLUMNS, "") | {"id": "1", "latitude_deg": "1.0"}

    def land(name):
        with open(os.path.join(landing, name), "w") as out:
            out.write(HEADER + "\n" + ",".join({**values, "ident": name}[c] for c in A.FEED_COLUMNS) + "\n")

    def refreshed(*names):
        times = spark.createDataFrame([(n, TS) for n in names], "file_name string, landed_at timestamp_ntz")
        return [r.label for r in csv_refresh.csv_replay(spark, landing, times, _master(spark), wh).runs]

    land("a.csv")
    assert refreshed("a.csv") == ["a.csv"]
    land("b.csv")
    with pytest.raises(ValueError, match="b.csv"):
        refreshed("a.csv")
    assert refreshed("a.csv", "b.csv") == ["b.csv"] and refreshed("a.csv", "b.csv") == []

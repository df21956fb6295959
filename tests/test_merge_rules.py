"""The change test and key rules of the merge, case by case."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.operators import merge

RUN_TS = dt.datetime(2024, 6, 1)
CREATED = dt.datetime(2020, 1, 1)
SOURCE_SCHEMA = ("s_id bigint, identifier string, name string, latitude double, "
                 "longitude double, city string, province string, country string")

# (case, target name, target latitude, source name, source latitude,
#  updated, name after, latitude after). Other attributes are equal.
CHANGE_CASES = [
    ("equal after upper", "A", 1.5, "A", 1.5, False, "A", 1.5),
    ("renamed", "A", 1.5, "B", 1.5, True, "B", 1.5),
    ("lower-case target", "a", 1.5, "A", 1.5, True, "A", 1.5),
    ("moved", "A", 1.5, "A", 2.5, True, "A", 2.5),
    ("text is backfilled", None, 1.5, "A", 1.5, True, "A", 1.5),
    ("coordinate is not backfilled", "A", None, "A", 1.5, False, "A", None),
    ("coordinate rides along", "A", None, "B", 1.5, True, "B", 1.5),
    ("empty source text alone", "A", 1.5, None, 1.5, False, "A", 1.5),
    ("NULL source coordinate alone", "A", 1.5, "A", None, False, "A", 1.5),
    ("NULL rides along", "A", 1.5, None, 2.5, True, None, 2.5),
    ("space equals the sentinel", None, 1.5, " ", 1.5, False, None, 1.5),
    ("all NULL", None, None, None, None, False, None, None),
]


def _master(spark, rows):
    return spark.createDataFrame(rows, A.MASTER_SCHEMA)


def _target(i, ident, name, lat, version=0):
    return (i, ident, name, lat, 9.0, "C", "P", "XX", CREATED, CREATED, version)


def _source(spark, rows):
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


def test_change_cases(spark):
    master = _master(spark, [_target(i + 1, f"K{i}", c[1], c[2])
                             for i, c in enumerate(CHANGE_CASES)])
    source = _source(spark, [(100 + i, f"K{i}", c[3], c[4], 9.0, "C", "P", "XX")
                             for i, c in enumerate(CHANGE_CASES)])
    merged = {r["identifier"]: r for r in merge.merge_upsert(master, source, RUN_TS).collect()}
    for i, (case, *_, updated, name, lat) in enumerate(CHANGE_CASES):
        row = merged[f"K{i}"]
        assert row["action"] == ("update" if updated else "unchanged"), case
        assert (row["name"], row["latitude"]) == (name, lat), case
        assert row["modified"] == (RUN_TS if updated else CREATED), case
        assert row["version"] == (1 if updated else 0), case


def test_change_predicate_never_null(spark):
    master = _master(spark, [_target(i + 1, f"K{i}", c[1], c[2])
                             for i, c in enumerate(CHANGE_CASES)])
    source = _source(spark, [(100 + i, f"K{i}", c[3], c[4], 9.0, "C", "P", "XX")
                             for i, c in enumerate(CHANGE_CASES)])
    flags = merge.match_join(master, source).select("changed").collect()
    assert len(flags) == len(CHANGE_CASES)
    assert all(r["changed"] is not None for r in flags)


def test_key_cases(spark):
    master = _master(spark, [
        _target(10, "KJFK", "JFK", 1.0),
        _target(20, "ONLY-T", "T", 1.0),
        _target(30, "DUP", "OLD", 1.0, version=None),
        _target(31, "DUP", "OLD", 1.0, version=2),
        _target(40, None, "NULL KEY", 1.0),
    ])
    source = _source(spark, [
        (1, "kjfk", "JFK", 1.0, 9.0, "C", "P", "XX"),
        (2, "NEW", "N", 1.0, 9.0, "C", "P", "XX"),
        (3, "NEW", "N", 1.0, 9.0, "C", "P", "XX"),
        (4, None, "E", 1.0, 9.0, "C", "P", "XX"),
        (5, "DUP", "NEW NAME", 1.0, 9.0, "C", "P", "XX"),
    ])
    rows = merge.merge_upsert(master, source, RUN_TS).collect()
    by_action = {}
    for r in rows:
        by_action.setdefault(r["action"], []).append(r)
    assert len(rows) == 5 + 4
    assert sorted(r["identifier"] or "" for r in by_action["insert"]) == ["", "NEW", "NEW", "kjfk"]
    inserted_ids = sorted(r["id"] for r in by_action["insert"])
    assert inserted_ids == [41, 42, 43, 44]
    assert all(r["version"] == 0 and r["created"] == RUN_TS for r in by_action["insert"])
    updated = {r["id"]: r for r in by_action["update"]}
    assert set(updated) == {30, 31}
    assert updated[30]["version"] is None and updated[31]["version"] == 3
    assert sorted(r["id"] for r in by_action["retained"]) == [10, 20, 40]


def test_duplicate_matched_key_fails(spark):
    master = _master(spark, [_target(1, "K", "A", 1.0)])
    source = _source(spark, [(1, "K", "A", 1.0, 9.0, "C", "P", "XX"),
                             (2, "K", "A", 1.0, 9.0, "C", "P", "XX")])
    with pytest.raises(merge.MergeCardinalityError) as err:
        merge.merge_upsert(master, source, RUN_TS)
    assert err.value.keys == ["K"]
    assert merge.cardinality_violations(master, source).collect()[0]["source_rows"] == 2


def test_empty_master_numbers_from_one_and_first_id(spark):
    source = _source(spark, [(i, f"K{i}", "N", 1.0, 9.0, "C", "P", "XX") for i in range(5)])
    empty = _master(spark, [])
    ids = sorted(r["id"] for r in merge.merge_upsert(empty, source, RUN_TS).collect())
    assert ids == [1, 2, 3, 4, 5]
    ids = sorted(r["id"] for r in merge.merge_insert(empty, source, RUN_TS, first_id=100).collect())
    assert ids == [100, 101, 102, 103, 104]


def test_repeat_is_a_noop(spark):
    master = _master(spark, [_target(1, "A", "X", 1.0), _target(2, "B", "Y", 2.0)])
    source = _source(spark, [(1, "A", "X2", 1.0, 9.0, "C", "P", "XX"),
                             (2, "C", "Z", 3.0, 9.0, "C", "P", "XX")])
    once = merge.merge_upsert(master, source, RUN_TS).drop("action")
    twice = merge.merge_upsert(once, source, RUN_TS + dt.timedelta(days=1))
    actions = sorted(r["action"] for r in twice.collect())
    assert actions == ["retained", "unchanged", "unchanged"]


def test_extra_master_column_kept_on_update_null_on_insert(spark):
    master = _master(spark, [_target(1, "A", "X", 1.0)]).withColumn("note", F.lit("keep"))
    source = _source(spark, [(1, "A", "NEW", 1.0, 9.0, "C", "P", "XX"),
                             (2, "B", "N", 1.0, 9.0, "C", "P", "XX")])
    rows = {r["identifier"]: r for r in merge.merge_upsert(master, source, RUN_TS).collect()}
    assert rows["A"]["note"] == "keep" and rows["A"]["action"] == "update"
    assert rows["B"]["note"] is None


def test_changed_attributes_lists_values_that_ride_along(spark):
    master = _master(spark, [_target(1, "A", "X", 1.5)])
    source = _source(spark, [(1, "A", None, 2.5, 9.0, "C", "P", "XX")])
    rows = {r["column_name"]: r for r in merge.changed_attributes(master, source).collect()}
    assert set(rows) == {"name", "latitude"}
    assert (rows["name"]["old_text"], rows["name"]["new_text"]) == ("X", None)
    assert (rows["latitude"]["old_number"], rows["latitude"]["new_number"]) == (1.5, 2.5)


def test_merge_plan_has_no_python_or_nested_loop(spark):
    master = _master(spark, [_target(1, "A", "X", 1.0)])
    source = _source(spark, [(1, "A", "Y", 1.0, 9.0, "C", "P", "XX")])
    plan = merge.joined_with_source(master, source)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "NestedLoop" not in plan and "Cartesian" not in plan

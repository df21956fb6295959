"""Surrogate keys and snapshot publishing."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators.keys import number_rows
from tarmac.sources import snapshots


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(keys=st.lists(st.one_of(st.none(), st.text(max_size=3)), max_size=40),
       parts=st.integers(min_value=1, max_value=6), base=st.integers(0, 10**12))
def test_ids_follow_key_order_whatever_the_partitioning(spark, keys, parts, base):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i long")
    got = number_rows(df.repartition(parts), ["k", "i"], base).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(base + 1, base + 1 + len(keys)))
    ordered = sorted(got, key=lambda r: r["id"])
    expect = sorted(((k is not None, k or "", i) for i, k in enumerate(keys)))
    assert [(r["k"] is not None, r["k"] or "", r["i"]) for r in ordered] == expect


def test_unordered_numbering_is_distinct_and_consecutive(spark):
    df = spark.range(0, 500, numPartitions=7).selectExpr("id AS k")
    got = number_rows(df, (), 1000).collect()
    assert sorted(r["id"] for r in got) == list(range(1001, 1501))
    assert sorted(r["k"] for r in got) == list(range(500))


def test_publish_and_read_latest(spark, scratch):
    root = os.path.join(scratch, "t")
    assert snapshots.latest_version(spark, root) is None
    v1 = snapshots.publish(spark.range(3), root, {"note": "a"})
    v2 = snapshots.publish(spark.range(5), root)
    assert (v1, v2) == (1, 2)
    assert snapshots.read(spark, root).count() == 5
    assert snapshots.read(spark, root, 1).count() == 3
    assert snapshots.metadata(spark, root, 1)["note"] == "a"


def test_failed_write_leaves_previous_snapshot(spark, scratch):
    root = os.path.join(scratch, "t")
    snapshots.publish(spark.range(3), root)
    bad = spark.range(10).selectExpr("id", "assert_true(id < 5) AS x")
    with pytest.raises(Exception):
        snapshots.publish(bad, root)
    assert snapshots.latest_version(spark, root) == 1
    assert snapshots.read(spark, root).count() == 3
    assert snapshots.publish(spark.range(4), root) == 3
    with pytest.raises(FileNotFoundError):
        snapshots.read(spark, root, 2)

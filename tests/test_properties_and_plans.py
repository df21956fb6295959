"""Merge invariants on random inputs, and plan shape of the main jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac import airports as A
from tarmac.operators import merge
from tarmac.plans import jobs

RUN_TS = dt.datetime(2024, 6, 1)
CREATED = dt.datetime(2020, 1, 1)
SOURCE_SCHEMA = ("s_id bigint, identifier string, name string, latitude double, "
                 "longitude double, city string, province string, country string")

keys = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "a", " A", "D"]))
names = st.one_of(st.none(), st.sampled_from(["X", "Y", " "]))
coords = st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.25]))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(master=st.lists(st.tuples(keys, names, coords, st.one_of(st.none(), st.integers(0, 5))),
                       max_size=8),
       source=st.lists(st.tuples(keys, names, coords), max_size=8),
       parts=st.integers(1, 4))
def test_merge_invariants(spark, master, source, parts):
    t_rows = [(10 + i, k, n, c, 1.0, None, None, "XA", CREATED, CREATED, v)
              for i, (k, n, c, v) in enumerate(master)]
    s_rows = [(100 + i, k, n, c, 1.0, None, None, "XA") for i, (k, n, c) in enumerate(source)]
    t = spark.createDataFrame(t_rows, A.MASTER_SCHEMA).repartition(parts)
    s = spark.createDataFrame(s_rows, SOURCE_SCHEMA).repartition(parts)
    t_keys = {k for k, *_ in master if k is not None}
    s_counts = {}
    for k, *_ in source:
        if k is not None:
            s_counts[k] = s_counts.get(k, 0) + 1
    if any(s_counts.get(k, 0) > 1 for k in t_keys):
        with pytest.raises(merge.MergeCardinalityError):
            merge.merge_upsert(t, s, RUN_TS)
        return
    out = merge.merge_upsert(t, s, RUN_TS).collect()
    inserted = [r for r in out if r["action"] == "insert"]
    assert len(out) == len(master) + len(inserted)
    assert len(inserted) == sum(1 for k, *_ in source if k is None or k not in t_keys)
    ids = [r["id"] for r in out]
    assert len(ids) == len(set(ids))
    assert all(r["id"] > 10 + len(master) - 1 for r in inserted) or not master
    before = {row[0]: row for row in t_rows}
    for r in out:
        if r["action"] != "insert":
            old = before[r["id"]]
            assert r["identifier"] == old[1] and r["created"] == CREATED
            if r["action"] != "update":
                assert tuple(r[c] for c in A.MASTER_COLUMNS) == old
    again = merge.merge_upsert(t.coalesce(1), s.coalesce(1), RUN_TS).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


PLAN_JOBS = ["typed_projection_job", "parse_diagnostics_job", "load_counts_job",
             "normalize_source_job", "change_predicate_job", "merge_cardinality_check_job",
             "changed_attributes_job", "source_duplicate_keys_job", "near_miss_keys_job"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                "CartesianProduct", "Window"):
        assert bad not in plan, (name, bad)


def test_feed_scan_prunes_columns_and_pushes_the_date(spark, data_root):
    df = jobs._records(spark, f"{data_root}/sf0.001", ["id", "ident"], "2026-03-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(snapshot_date" in plan
    assert "keywords" not in plan

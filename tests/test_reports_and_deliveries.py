"""Comparing masters, finding rekeyed airports, and recurring refreshes with a ledger.

All rows and file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

from tarmac import airports as A
from tarmac.operators import compare
from tarmac.plans import deliveries, refresh
from tarmac.plans.refresh import Warehouse
from tarmac.sources import snapshots

NOON, LATER = dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 2, 12)
FILES = "path string, landed_at timestamp_ntz, body binary"


def _master(spark, *rows):
    return spark.createDataFrame(
        [(i, key, name, lat, 2.0, "C", None, "XA", NOON, at, version) for i, key, name, lat, at, version in rows],
        A.MASTER_SCHEMA)


def test_diff_lists_added_removed_and_changed_values(spark):
    before = _master(spark, (1, "K1", "ONE", 1.0, NOON, 0), (2, "K2", None, float("nan"), NOON, None),
                     (3, "K3", "X", 1.0, NOON, 0))
    after = _master(spark, (1, "K1", "one", 1.5, LATER, 1), (2, "K2", None, float("nan"), NOON, None),
                    (4, None, "NEW", 1.0, LATER, 0))
    got = {tuple(r) for r in compare.diff(before, after).collect()}
    none = (None,) * 6
    assert got == {
        (1, "K1", "changed", "name", "ONE", "one", None, None, None, None),
        (1, "K1", "changed", "latitude", None, None, 1.0, 1.5, None, None),
        (1, "K1", "changed", "modified", None, None, None, None, NOON, LATER),
        (1, "K1", "changed", "version", None, None, 0.0, 1.0, None, None),
        (3, "K3", "removed", None, *none), (4, None, "added", None, *none)}
    assert compare.diff(before, before).count() == 0


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * compare.EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


def test_rekeyed_pairs_equal_all_pairs_also_at_poles_and_date_line(spark):
    rng = random.Random(5)
    centres = [(0, 0), (89.999, 10), (-90, 0), (12, 179.999), (12, -179.999), (48.1, 11.5)]

    def points(n):
        return [(lat + rng.uniform(-.01, .01), lon + rng.uniform(-.01, .01)) for lat, lon in centres for _ in range(n)]

    old, new = points(15), points(15)
    retained = spark.createDataFrame(
        [(i, None, "Mid Field", *p) for i, p in enumerate(old)] + [(900, "N", None, 0.0, 0.0), (901, "L", "X", None, 0.0)],
        "id long, identifier string, name string, latitude double, longitude double")
    inserted = spark.createDataFrame(
        [(str(i), "MID FIELD", *p) for i, p in enumerate(new)] + [("n", None, 0.0, 0.0), ("l", "X", 0.0, None)],
        "identifier string, name string, latitude double, longitude double")
    got = [(r["id"], int(r["new_identifier"])) for r in compare.rekeyed(retained, inserted).collect()]
    want = [(i, j) for i, a in enumerate(old) for j, b in enumerate(new) if _km(a, b) <= 1]
    assert want and sorted(got) == want


def _csv(*idents):
    lines = [",".join({"id": str(n), "ident": key, "name": "Alpha"}.get(c, "") for c in A.FEED_COLUMNS)
             for n, key in enumerate(idents)]
    return "\n".join([",".join(A.FEED_COLUMNS), *lines]).encode()


def test_ledger_tells_what_became_of_each_delivered_file(spark, scratch):
    wh, master = Warehouse(scratch), _master(spark, (1, "K1", "ONE", 1.0, NOON, 0))
    first = spark.createDataFrame([
        ("in/1/a.csv", NOON, _csv("K1", "K2")), ("in/1/b.csv", LATER, _csv("K1", "K1")),
        ("in/1/c.csv", NOON, _csv("K9") + b"\xe9"), ("in/1/d.csv", NOON, None), ("in/1/e.csv", NOON, _csv())], FILES)
    second = spark.createDataFrame([
        ("in/2/a.csv", NOON, _csv("K3")), ("in/2/b.csv", NOON, _csv("K1")), ("in/2/c.csv", NOON, _csv("K9"))], FILES)
    for files in (first, second, second, first):
        deliveries.refresh_folder(spark, files, master, wh)
    assert sorted(map(tuple, deliveries.ledger(spark, wh).collect())) == [
        ("in/1/a.csv", "applied", 2, 0, 1, 1), ("in/1/b.csv", "refused", None, None, None, None),
        ("in/1/c.csv", "failed", None, None, None, None), ("in/1/d.csv", "failed", None, None, None, None),
        ("in/1/e.csv", "applied", 0, 0, 0, 0), ("in/2/a.csv", "repeated", None, None, None, None),
        ("in/2/b.csv", "applied", 1, 0, 0, 0), ("in/2/c.csv", "applied", 1, 0, 0, 1)]
    assert len(snapshots.committed_versions(spark, wh.master)) == 4
    assert {r["identifier"] for r in refresh.current_master(spark, wh).collect()} == {"K1", "K2", "K9"}


def test_a_run_that_lost_its_ledger_is_not_applied_twice(spark, scratch, monkeypatch):
    wh, master = Warehouse(scratch), _master(spark)
    files = spark.createDataFrame([("a.csv", NOON, _csv("K1"))], FILES)
    publish = snapshots.publish

    def stopped(df, root, *args, **kwargs):
        if root.endswith("ledger"):
            raise OSError("stopped")
        return publish(df, root, *args, **kwargs)

    monkeypatch.setattr(snapshots, "publish", stopped)
    try:
        deliveries.refresh_folder(spark, files, master, wh)
    except OSError:
        pass
    monkeypatch.setattr(snapshots, "publish", publish)
    deliveries.refresh_folder(spark, files, master, wh)
    assert [tuple(r) for r in deliveries.ledger(spark, wh).collect()] == [("a.csv", "applied", 1, 0, 0, 1)]
    assert len(snapshots.committed_versions(spark, wh.master)) == 1


def test_quarantine_keeps_bytes_and_gives_the_first_reason(spark):
    bad = _csv("K1")[:-3] + b"\xc3"
    files = spark.createDataFrame([("x/y/a.csv", NOON, bad), ("b.csv", NOON, b"a,b\n1"), ("c.csv", NOON, _csv())], FILES)
    rows = {r["path"]: r for r in deliveries.quarantine(files).collect()}
    assert {p: (r["folder"], r["reason"], r["size_bytes"]) for p, r in rows.items()} == {
        "x/y/a.csv": ("x/y", "encoding", len(bad)), "b.csv": ("", "field_count", 5)}
    assert bytes(rows["x/y/a.csv"]["body"]) == bad

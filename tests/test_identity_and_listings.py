"""Crosswalk, lookup and dropouts against hand-worked cases.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tarmac.operators import identity, listings

MASTER = "id long, identifier string, name string, latitude double, longitude double, action string"


def test_crosswalk_follows_chains(spark):
    rows = [
        (1, "K1", "ALPHA", 10.0, 10.0, "retained"), (2, " k1 ", "OTHER", 0.0, 0.0, "unchanged"),
        # Under a new identifier, and that identifier in another spelling.
        (9, "N1", "ALPHA", 10.001, 10.0, "insert"), (10, "n1", "X", 50.0, 50.0, "insert"),
        (11, "ZZ", "Y", 1.0, 1.0, "insert"), (12, "zz ", "Y", 1.0, 1.0, "insert"),
        (3, None, "A", 1.0, 1.0, "retained"), (4, "  ", "B", 1.0, 1.0, "retained"), (5, None, "GAMMA", 20.0, 20.0, "retained"),
        (13, None, "GAMMA", 20.0, 20.0, "insert"), (6, "K6", "C", None, None, "update")]
    got = {tuple(r) for r in identity.crosswalk(spark.createDataFrame(rows, MASTER)).collect()}
    assert got == {(2, " k1 ", 1, "K1"), (9, "N1", 1, "K1"), (10, "n1", 1, "K1"), (12, "zz ", 11, "ZZ"), (13, None, 5, None)}
    assert identity.crosswalk(spark.createDataFrame([], MASTER)).count() == 0


def test_crosswalk_joins_a_long_chain(spark):
    rows = [(i, f"K{i // 2}" + " " * (i % 2), f"NAME {(i + 1) // 2}", 5.0, 5.0, "insert" if i % 4 in (2, 3) else "retained") for i in range(200)]
    got = identity.crosswalk(spark.createDataFrame(rows, MASTER)).collect()
    assert {(r["id"], r["kept_id"]) for r in got} == {(i, 0) for i in range(1, 200)}


def test_lookup_counts_rows_that_share_a_term(spark):
    rows = [(1, "K1", "Alpha", None, "AAA", "", "alpha, Field One ,,"), (2, "K2", " aaa", "K1", None, None, None)]
    got = identity.lookup(spark.createDataFrame(
        rows, "id long, identifier string, name string, gps_code string, iata_code string, local_code string, keywords string"))
    assert sorted((r["term"], r["id"], r["airports"]) for r in got.collect()) == [
        ("AAA", 1, 2), ("AAA", 2, 2), ("ALPHA", 1, 1), ("FIELD ONE", 1, 1), ("K1", 1, 2), ("K1", 2, 2), ("K2", 2, 1)]


def test_dropouts_pass_over_interrupted_deliveries(spark):
    day = lambda n: dt.date(2026, 3, n)
    manifest = spark.createDataFrame([("a", day(1), 3), ("b", day(2), 3), ("c", day(3), 2), ("d", day(4), 1), ("d2", day(4), 1), ("e", day(5), 9)],
                                     "feed_file string, snapshot_date date, records long")
    lines = {"a": ["K1", "K2", "K3"], "b": ["K1", "K2"], "c": ["K2", "k1", "beyond"], "d": ["K1"], "d2": [""], "stray": ["K2"]}
    feed = spark.createDataFrame([(name, n, ident) for name, idents in lines.items() for n, ident in enumerate(idents, 1)] * 2,
                                 "feed_file string, line_no long, ident string")
    assert sorted(map(tuple, listings.dropouts(feed, manifest).collect())) == [
        ("K1", day(1), day(3)), ("K2", day(3), day(4)), ("K3", day(1), day(3)), ("k1", day(3), day(4))]
    assert listings.dropouts(feed.limit(0), manifest).count() == 0

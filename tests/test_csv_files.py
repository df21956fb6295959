"""Strict CSV rules, header binding and per-file validation.

All file contents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from tarmac import airports as A
from tarmac.plans import csv_refresh
from tarmac.plans.refresh import Warehouse
from tarmac.sources import csv_files, csv_folder
from tarmac.sources.csv_files import check_file, split_records

HEADER = ",".join(A.FEED_COLUMNS)


def _row(**over):
    values = {c: "" for c in A.FEED_COLUMNS}
    values.update(id="1", ident="K1", name="Alpha", latitude_deg="1.5", longitude_deg="2.5")
    values.update(over)
    return values


def _line(values, order=A.FEED_COLUMNS):
    return ",".join(values[c] for c in order)


@pytest.mark.parametrize("text,records", [
    ('a,b\n"x ""y"", z",2\n', [["a", "b"], ['x "y", z', "2"]]),
    ('a,b\n"l1\nl2",2\n', [["a", "b"], ["l1\nl2", "2"]]),
    ("a,b\r\n\r\n1,2\r\n\n", [["a", "b"], ["1", "2"]]),
    ('a,b\n,""\n', [["a", "b"], ["", ""]]),
    ("a,b\nNA, x \n", [["a", "b"], ["NA", " x "]]),
    ("\ufeffa,b\n1,2", [["a", "b"], ["1", "2"]]),
    ('a,b\n"l1\r\nl2",2\n', [["a", "b"], ["l1\nl2", "2"]]),
])
def test_records(text, records):
    assert split_records(text) == records


@pytest.mark.parametrize("text,reason", [
    ("", "empty"),
    ("\n\r\n", "empty"),
    ('a,b\n"x"y",1\n', "bad_quote"),
    ('a,b\nx"y,1\n', "bad_quote"),
    ('a,b\n1,"x', "bad_quote"),
    ("a,b\n1\n", "field_count"),
    ("a,b\n1,2,3\n", "field_count"),
    ("a,a\n1,2\n", "missing_header"),
    ('a,b\n1\n"x"y",1\n', "bad_quote"),
])
def test_refused_files(text, reason):
    assert check_file(text, ("a", "b")) == (None, reason)


def test_header_only_file_is_loadable():
    records, reason = check_file("a,b\n", ("a", "b"))
    assert reason is None and records == [["a", "b"]]


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(text.encode("utf-8"))


def test_binding_by_name_ignores_column_order(spark, scratch):
    rows = [_row(id="1", ident="K1"), _row(id="2", ident="K2", name='Bee "B", Ltd')]
    order = list(reversed(A.FEED_COLUMNS))

    def quoted(values, cols):
        return ",".join('"' + values[c].replace('"', '""') + '"' for c in cols)

    _land(scratch, {
        "plain.csv": HEADER + "\n" + "\n".join(quoted(r, A.FEED_COLUMNS) for r in rows) + "\n",
        "reordered.csv": ",".join(order) + "\n" + "\n".join(quoted(r, order) for r in rows),
        "dup_name.csv": HEADER + ",name\n" + "\n".join(
            quoted(r, A.FEED_COLUMNS) + ',"' + r["name"].replace('"', '""') + '"' for r in rows),
    })
    bound = csv_folder.bound_records(csv_folder.read_folder(spark, scratch), A.FEED_COLUMNS)
    by_file = {}
    for r in bound.collect():
        by_file.setdefault(r["file_name"], []).append(tuple(r[c] for c in A.FEED_COLUMNS))
    assert sorted(by_file["plain.csv"]) == sorted(by_file["reordered.csv"]) \
        == sorted(by_file["dup_name.csv"])
    assert ('2', 'K2', '', 'Bee "B", Ltd') == sorted(by_file["plain.csv"])[1][:4]


def test_duplicate_header_last_one_wins(spark, scratch):
    header = HEADER.replace("name,", "name,name,", 1)
    values = _row()
    line = ",".join(values[c] if c != "name" else "Old,New" for c in A.FEED_COLUMNS)
    _land(scratch, {"dup.csv": header + "\n" + line + "\n"})
    row = csv_folder.bound_records(csv_folder.read_folder(spark, scratch), A.FEED_COLUMNS).first()
    assert row["name"] == "New"
    positions = {r["column_name"]: r["position"] for r in
                 csv_folder.bind_headers(csv_folder.read_folder(spark, scratch), A.FEED_COLUMNS)
                 .collect()}
    assert positions["name"] == 4


def test_validation_and_typed_ingest(spark, scratch):
    landing = os.path.join(scratch, "landing")
    good = HEADER + "\n" + _line(_row()) + "\n" + _line(_row(id="x9", ident="BAD")) + "\n"
    _land(landing, {
        "good.csv": good,
        "empty.csv": "",
        "header_only.csv": HEADER + "\n",
        "ragged.csv": HEADER + "\n" + _line(_row())[:-1].rsplit(",", 1)[0] + "\n",
        "missing.csv": HEADER.replace(",municipality", "") + "\n",
        "stray.csv": HEADER + "\n" + _line(_row(name='"A"B"')) + "\n",
        "extra.csv": HEADER + ",score\n" + _line(_row(id="3", ident="K3")) + ",7\n",
    })
    wh = Warehouse(os.path.join(scratch, "wh"))
    report = {r["file_name"]: (r["status"], r["reason"], r["records"])
              for r in csv_refresh.validate(spark, landing, wh).collect()}
    assert report == {
        "good.csv": ("ok", None, 2), "empty.csv": ("failed", "empty", None),
        "header_only.csv": ("ok", None, 0), "ragged.csv": ("failed", "field_count", None),
        "missing.csv": ("failed", "missing_header", None),
        "stray.csv": ("failed", "bad_quote", None), "extra.csv": ("ok", None, 1),
    }
    typed = csv_refresh.typed_ingest(spark, landing, wh).collect()
    assert sorted((r["file_name"], r["record_no"], r["id"]) for r in typed) == [
        ("extra.csv", 1, 3), ("good.csv", 1, 1)]
    assert all(r["type"] is None and r["latitude_deg"] == 1.5 for r in typed)


LONG_FIELD = "line\r\n" * 40
EDGE_CASES = {
    "breaks.csv": "a,b\r\n" + "".join(f'{i},"x{i}\n\n, ""q"" {i}"\r\n\r\n' for i in range(60)),
    "long field.csv": f'a,b\n1,"{LONG_FIELD}"\n2,z\n',
    "header%20break+.csv": '"a\nz",b\n1,2\n',
    "mark.csv": "\ufeffa,b\n\ufeff1,2\n\ufeff3,4",
    "late quote.csv": "a,b\n" + "1,2\n" * 50 + 'x"y,1\n' + "1,2\n" * 50,
    "closed late.csv": 'a,b\n1,"x\n' + "1,2\n" * 50 + '3,y"z\n',
    "never closed.csv": 'a,b\n1,"x\n' + "1,2\n" * 50,
    "lost start.csv": 'a,b\nx"y"z,1\n1,"u\n' + "1,2\n" * 100,
    "late width.csv": "a,b\n" + "1,2\n" * 50 + "1\n",
    "blank.csv": "\n\r\n\n",
    "day 1/same.csv": "a,b\n1,2\n",
    "day 2/same.csv": "b,a\n3,4\n",
    "empty.csv": "",
}


@pytest.mark.parametrize("piece_bytes,range_bytes", [(7, 1 << 20), (200, 1500)])
def test_files_cut_into_pieces_read_like_whole_ones(spark, scratch, monkeypatch, piece_bytes, range_bytes):
    monkeypatch.setattr(csv_folder, "PIECE_BYTES", piece_bytes)
    for name, text in EDGE_CASES.items():
        folder, _, last = name.rpartition("/")
        _land(os.path.join(scratch, folder), {last: text})
    with open(os.path.join(scratch, "latin.csv"), "wb") as out:
        out.write(b"a,b\n" + b"1,2\n" * 50 + b"\xe9,1\n")
    setting = "spark.sql.files.maxPartitionBytes"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, str(range_bytes))
    try:
        folder = csv_folder.read_folder(spark, scratch)
    finally:
        spark.conf.set(setting, earlier)
    reasons = {r["file_name"]: r["reason"] for r in folder.files.collect()}
    found = {}
    for r in csv_folder.scan_records(folder).orderBy("file_name", "record_no").collect():
        found.setdefault(r["file_name"], []).append((r["record_no"], r["fields"]))
    whole = {name: check_file(text) for name, text in EDGE_CASES.items()} | {"latin.csv": (None, "encoding")}
    assert reasons == {name: reason for name, (_, reason) in whole.items()}
    assert found == {name: list(enumerate(records)) for name, (records, _) in whole.items() if records}


def test_equal_names_in_two_folders_are_two_runs(spark, scratch):
    landing, stamp = os.path.join(scratch, "landing"), dt.datetime(2020, 1, 1)
    for day, ident in (("monday", "K1"), ("tuesday", "K2")):
        _land(os.path.join(landing, day), {"x.csv": HEADER + "\n" + _line(_row(ident=ident)) + "\n"})
    master = spark.createDataFrame([(1, "K0", "OLD", 1.0, 2.0, None, None, None, stamp, stamp, 0)], A.MASTER_SCHEMA)
    result = csv_refresh.csv_replay(spark, landing, csv_folder.landing_times(spark, landing), master,
                                    Warehouse(os.path.join(scratch, "wh")))
    assert sorted((r.label, r.inserted) for r in result.runs) == [("monday/x.csv", 1), ("tuesday/x.csv", 1)]
    assert {r["identifier"] for r in result.master(spark).collect()} == {"K0", "K1", "K2"}


@pytest.fixture
def cut_landing(scratch, monkeypatch):
    """A made-up good file, and one with a stray quote before a field that is never closed, read in pieces."""
    monkeypatch.setattr(csv_folder, "PIECE_BYTES", 400)
    good = HEADER + "\n" + _line(_row()) + "\n"
    _land(os.path.join(scratch, "cut"), {"good.csv": good, "bad.csv": HEADER + '\nx"y"z,1\n1,"u\n' + "1,2\n" * 400})
    return os.path.join(scratch, "cut")


def test_headers_bind_beside_a_cut_file_with_a_stray_quote(spark, cut_landing):
    bound = csv_folder.bind_headers(csv_folder.read_folder(spark, cut_landing), A.FEED_COLUMNS).collect()
    assert sorted((r["position"], r["file_name"], r["column_name"]) for r in bound) == [
        (i, "good.csv", c) for i, c in enumerate(A.FEED_COLUMNS)]


def test_a_cut_file_with_a_stray_quote_is_reported(spark, scratch, cut_landing):
    report = csv_refresh.validate(spark, cut_landing, Warehouse(os.path.join(scratch, "wh"))).collect()
    assert sorted(map(tuple, report)) == [("bad.csv", "failed", "bad_quote", None), ("good.csv", "ok", None, 1)]


def test_typed_rows_come_from_the_files_beside_a_cut_one(spark, scratch, cut_landing):
    typed = csv_refresh.typed_ingest(spark, cut_landing, Warehouse(os.path.join(scratch, "wh"))).collect()
    assert [(r["file_name"], r["record_no"], r["ident"]) for r in typed] == [("good.csv", 1, "K1")]


def test_a_refresh_goes_on_beside_a_cut_file_with_a_stray_quote(spark, scratch, cut_landing):
    master = spark.createDataFrame([], A.MASTER_SCHEMA)
    result = csv_refresh.csv_replay(spark, cut_landing, csv_folder.landing_times(spark, cut_landing), master,
                                    Warehouse(os.path.join(scratch, "wh")))
    assert [(r.label, r.inserted) for r in result.runs] == [("good.csv", 1)]


def test_a_long_file_is_handed_over_in_parts(monkeypatch):
    monkeypatch.setattr(csv_files, "RECORDS_AT_ONCE", 2)
    files = pd.DataFrame({"file_name": ["x.csv"], "content": [b"a,b\n1,2\n3,4\n5,6\n"]})
    parts = [part.values.tolist() for part in csv_files._bind_batches(("b",))(iter([files]))]
    assert parts == [[["x.csv", 1, "2"], ["x.csv", 2, "4"]], [["x.csv", 3, "6"]]]

"""Streaming refresh and replay: exactly once per feed file, restartable.

Feed rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarmac import airports as A
from tarmac.plans import refresh, replay
from tarmac.plans.refresh import Warehouse
from tarmac.sources import snapshots
from tarmac.sources.feed import distinct_files, read_table
from tarmac.streaming import feed_stream
from tests.conftest import as_bag

DAY = dt.datetime(2026, 3, 1, 2, 0, 0, 123456)


def _feed_row(file, line, ident, name, lat="1.5", fid=None, day=0, landed=0):
    values = {c: "" for c in A.FEED_COLUMNS}
    values.update(id=str(fid or line), ident=ident, name=name, latitude_deg=lat,
                  longitude_deg="2.5", iso_country="XA", iso_region="XA-01")
    return (file, (DAY + dt.timedelta(days=day)).date(),
            DAY + dt.timedelta(days=day, hours=landed), line, *[values[c] for c in A.FEED_COLUMNS])


FILES = {
    "f1.csv": [("f1.csv", 1, "A", "Alpha"), ("f1.csv", 2, "B", "Bravo"), ("f1.csv", 3, "", "Nil")],
    "f2.csv": [("f2.csv", 1, "A", "Alpha 2"), ("f2.csv", 2, "C", "Charlie"),
               ("f2.csv", 3, "C", "Charlie")],
    "f3.csv": [("f3.csv", 1, "B", "Bravo"), ("f3.csv", 2, "B", "Bravo again")],
    "f4.csv": [("f4.csv", 1, "D", "Delta", "n/a"), ("f4.csv", 2, "E", "Echo", "1.5", "x")],
}
# (file, day, landing hour); f4 describes an earlier day but lands last.
SCHEDULE = [("f1.csv", 0, 0), ("f2.csv", 1, 0), ("f3.csv", 2, 0), ("f4.csv", 1, 30)]


def _rows(name):
    _, day, landed = next(s for s in SCHEDULE if s[0] == name)
    out = []
    for r in FILES[name]:
        file, line, ident, nm = r[:4]
        lat = r[4] if len(r) > 4 else "1.5"
        fid = r[5] if len(r) > 5 else None
        out.append(_feed_row(file, line, ident, nm, lat, fid, day, landed))
    return out


def _master(spark):
    ts = dt.datetime(2020, 1, 1)
    return spark.createDataFrame(
        [(5, "A", "ALPHA", 1.5, 2.5, None, "01", "XA", ts, ts, 0),
         (6, "Z", "ZULU", 1.0, 1.0, None, None, "XA", ts, ts, 3),
         (7, None, "NO KEY", 1.0, 1.0, None, None, None, ts, ts, 1)], A.MASTER_SCHEMA)


def _land(spark, landing, deliveries):
    for seq, name in enumerate(deliveries):
        (spark.createDataFrame(_rows(name), feed_stream.FEED_SCHEMA).coalesce(1)
         .write.parquet(os.path.join(landing, f"{seq:03d}_{name}")))
    return os.path.join(landing, "*", "*.parquet")


@pytest.fixture
def landed(spark, scratch):
    # f3 is re-sent after f4 lands; the stream must ignore the second copy.
    return _land(spark, os.path.join(scratch, "landing"), ["f1.csv", "f2.csv", "f3.csv",
                                                           "f4.csv", "f3.csv"])


def _feed(spark):
    rows = [r for name, *_ in SCHEDULE for r in _rows(name)]
    return spark.createDataFrame(rows + _rows("f3.csv"), feed_stream.FEED_SCHEMA)


def test_replay_actions_and_refusal(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    result = replay.replay(spark, _feed(spark), _master(spark), wh, order="snapshot")
    assert [name for name, _ in result.failed] == ["f3.csv"]
    assert [(r["feed_file"], r["identifier"], r["source_rows"])
            for r in result.refused_keys(spark).collect()] == [("f3.csv", "B", 2)]
    rows = {r["identifier"]: r for r in result.master(spark).collect()}
    assert rows["A"]["action"] == "update" and rows["A"]["name"] == "ALPHA 2"
    assert rows["A"]["version"] == 1 and rows["A"]["id"] == 5
    assert rows["Z"]["action"] == "retained" and rows["Z"]["version"] == 3
    assert rows["B"]["action"] == "insert" and rows["B"]["name"] == "BRAVO"
    assert rows["D"]["latitude"] is None
    assert "E" not in rows  # its id does not parse
    ids = [r["id"] for r in result.master(spark).collect()]
    assert len(ids) == len(set(ids))


def test_stream_upsert_equals_landing_order_replay(spark, scratch, landed):
    wh = Warehouse(os.path.join(scratch, "stream"))
    feed_stream.run_upsert(spark, landed, wh, _master(spark), os.path.join(scratch, "ck"),
                           files_per_batch=2)
    streamed = refresh.merged_master(spark, wh, history=True)
    expect = replay.replay(spark, _feed(spark), _master(spark),
                           Warehouse(os.path.join(scratch, "replay")), order="landed")
    assert as_bag(streamed.collect()) == as_bag(expect.master(spark).collect())
    assert [f["feed_file"] for f in feed_stream.failed_files(spark, wh)] == ["f3.csv"]


@pytest.mark.parametrize("crash_at", [1, 3])
def test_stream_restart_matches_uninterrupted(spark, scratch, landed, crash_at):
    master = _master(spark)
    whole = Warehouse(os.path.join(scratch, "whole"))
    feed_stream.run_upsert(spark, landed, whole, master, os.path.join(scratch, "ck1"))
    cut = Warehouse(os.path.join(scratch, "cut"))
    seen = []

    def crash(name):
        seen.append(name)
        if len(seen) == crash_at:
            raise RuntimeError("made-up crash for the test")

    with pytest.raises((StreamingQueryException, RuntimeError)):
        feed_stream.run_upsert(spark, landed, cut, master, os.path.join(scratch, "ck2"),
                               files_per_batch=1, before_publish=crash)
    feed_stream.run_upsert(spark, landed, cut, master, os.path.join(scratch, "ck2"),
                           files_per_batch=1)
    assert as_bag(refresh.merged_master(spark, cut, history=True).collect()) == \
        as_bag(refresh.merged_master(spark, whole, history=True).collect())


def test_stream_ingest_takes_each_file_once(spark, scratch, landed):
    root = os.path.join(scratch, "ingest")
    feed_stream.run_ingest(spark, landed, root, os.path.join(scratch, "ck"), files_per_batch=2)
    counts = {r["feed_file"]: (r["records"], r["rejected"], r["staged"], r["warnings"])
              for r in feed_stream.read_output(spark, root, "counts").collect()}
    assert counts == {"f1.csv": (3, 0, 3, 0), "f2.csv": (3, 0, 3, 0), "f3.csv": (2, 0, 2, 0),
                      "f4.csv": (2, 1, 1, 1)}
    staging = feed_stream.read_output(spark, root, "staging")
    assert staging.count() == 9
    assert staging.select("feed_file", "line_no").distinct().count() == 9
    diag = feed_stream.read_output(spark, root, "diagnostics").collect()
    assert sorted((r["feed_file"], r["column_name"], r["action"]) for r in diag) == [
        ("f4.csv", "id", "rejected"), ("f4.csv", "latitude_deg", "nulled")]


def test_replay_matches_step_by_step_sql(spark, data_root, scratch):
    """Replay of the smallest tables against DuckDB applying the merge file by file."""
    from tarmac.plans import reference_sql
    folder = f"{data_root}/sf0.001"
    result = replay.replay(spark, read_table(spark, folder, "airport_feed"),
                           read_table(spark, folder, "airport_master"),
                           Warehouse(os.path.join(scratch, "wh")), order="snapshot")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW airport_feed AS SELECT * FROM '{folder}/airport_feed.parquet'")
    con.execute(f"CREATE TABLE cur AS SELECT *, CAST(NULL AS VARCHAR) AS hist "
                f"FROM '{folder}/airport_master.parquet'")
    files = con.sql("SELECT feed_file, min(snapshot_date) d, min(landed_at) l FROM airport_feed "
                    "GROUP BY 1 ORDER BY d, l, feed_file").fetchall()
    rank = "CASE {} WHEN 'insert' THEN 3 WHEN 'update' THEN 2 WHEN 'unchanged' THEN 1 ELSE 0 END"
    for name, _, landed_at in files:
        ts = landed_at.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
        source = reference_sql.feed_source_sql(f"feed_file = '{name}'")
        merged = reference_sql.merge_sql(source, "cur", ts)
        step = con.sql(merged).fetchall()
        if not step:
            continue
        con.execute(f"""CREATE OR REPLACE TABLE nxt AS
            SELECT m.*, CASE WHEN c.hist IS NULL OR {rank.format('m.action')} >
                        {rank.format('c.hist')} THEN m.action ELSE c.hist END AS hist
            FROM ({merged}) m LEFT JOIN cur c ON m.id = c.id""")
        con.execute("CREATE OR REPLACE TABLE cur AS SELECT * EXCLUDE (action) FROM nxt")
    want = con.sql("SELECT * EXCLUDE (hist), hist AS action FROM cur").fetchall()
    assert as_bag(result.master(spark).collect()) == as_bag(want)


def test_change_log_ends_in_the_final_master(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    result = replay.replay(spark, _feed(spark), _master(spark), wh, order="snapshot")
    log = result.change_log(spark).collect()
    final = {r["id"]: r for r in result.master(spark).collect()}
    last = {}
    for row in sorted(log, key=lambda r: r["snapshot"]):
        last[row["id"]] = row
    assert set(last) == {i for i, r in final.items() if r["action"] in ("insert", "update")}
    for i, row in last.items():
        assert tuple(row[c] for c in A.MASTER_COLUMNS) == \
            tuple(final[i][c] for c in A.MASTER_COLUMNS)
    assert {r["feed_file"] for r in log} <= {"f1.csv", "f2.csv", "f4.csv"}


def test_continuous_trigger_processes_what_lands(spark, scratch, landed):
    root = os.path.join(scratch, "continuous")
    query = feed_stream.run_ingest(spark, landed, root, os.path.join(scratch, "ck"),
                                   outputs=("counts",), processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    counts = {r["feed_file"]: r["records"]
              for r in feed_stream.read_output(spark, root, "counts").collect()}
    assert counts == {"f1.csv": 3, "f2.csv": 3, "f3.csv": 2, "f4.csv": 2}


def _parts(spark, folder, rows, parts):
    """Land made-up rows as ``parts`` Parquet files."""
    frame = spark.createDataFrame(rows, feed_stream.FEED_SCHEMA)
    frame.repartition(parts).write.mode("append").parquet(folder)


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_a_delivery_in_parts_loses_nothing(spark, scratch, files_per_batch):
    rows = [_feed_row("p.csv", i, f"K{i}", f"Name {i}") for i in range(1, 101)]
    landing = os.path.join(scratch, "landing")
    _parts(spark, landing, rows, 4)
    root = os.path.join(scratch, "out")
    ingest = lambda: feed_stream.run_ingest(spark, landing, root, f"{root}-ck", files_per_batch=files_per_batch)
    wh = Warehouse(os.path.join(scratch, "wh"))
    upsert = lambda: feed_stream.run_upsert(spark, landing, wh, _master(spark), f"{wh.root}/ck", files_per_batch=files_per_batch)
    for _ in range(2):  # the second time the delivery is sent again and the stream restarted
        ingest()
        upsert()
        assert feed_stream.read_output(spark, root, "staging").count() == 100
        assert [r["records"] for r in feed_stream.read_output(spark, root, "counts").collect()] == [100]
        assert refresh.merged_master(spark, wh, history=True).where("action = 'insert'").count() == 100
        _parts(spark, landing, rows, 2)


def test_a_listed_delivery_waits_for_its_last_part(spark, scratch):
    rows = [_feed_row("p.csv", i, f"K{i}", f"Name {i}") for i in range(1, 21)]
    landing, manifest = os.path.join(scratch, "landing"), os.path.join(scratch, "manifest")
    spark.createDataFrame([("p.csv", 20, DAY)], feed_stream.MANIFEST_SCHEMA).write.parquet(manifest)
    wh = Warehouse(os.path.join(scratch, "wh"))
    for part, inserted in ((rows[:8], 0), (rows[8:], 20)):
        _parts(spark, landing, part, 1)
        feed_stream.run_upsert(spark, landing, wh, _master(spark), f"{wh.root}/ck", manifest=manifest)
        assert refresh.merged_master(spark, wh, history=True).where("action = 'insert'").count() == inserted


def test_replay_again_applies_only_new_files(spark, scratch):
    wh, feed = Warehouse(os.path.join(scratch, "wh")), _feed(spark)
    first = replay.replay(spark, feed.where("feed_file != 'f4.csv'"), _master(spark), wh)
    second = replay.replay(spark, feed, _master(spark), wh)
    assert len(first.runs) == 3 and [r.label for r in second.runs] == ["f4.csv"]
    assert not replay.replay(spark, feed, _master(spark), wh).runs


def test_a_part_that_lands_late_is_applied(spark, scratch):
    rows = [_feed_row("p.csv", i, f"K{i}", f"Name {i}") for i in range(1, 11)]
    landing, wh = os.path.join(scratch, "landing"), Warehouse(os.path.join(scratch, "wh"))
    for part, inserted in ((rows[:5], 5), (rows[5:], 10), (rows[:7], 10)):
        _parts(spark, landing, part, 1)
        feed_stream.run_upsert(spark, landing, wh, _master(spark), f"{wh.root}/ck")
        assert refresh.merged_master(spark, wh, history=True).where("action = 'insert'").count() == inserted


def test_every_delivery_is_reported(spark, scratch):
    """Pieces that land late or never, an announcement that comes last, and a file that repeats a held key."""
    rows = lambda name, keys, hour: [_feed_row(name, i, k, k, landed=hour) for i, k in keys]
    landing, manifest = os.path.join(scratch, "landing"), os.path.join(scratch, "manifest")
    at = lambda hour: DAY + dt.timedelta(hours=hour)
    announce = lambda *files: spark.createDataFrame(list(files), feed_stream.MANIFEST_SCHEMA).write.mode("append").parquet(manifest)
    announce(("a", 3, at(0)), ("b", 2, at(0)), ("c", 2, at(0)), ("never", 4, at(0)))
    wh = Warehouse(os.path.join(scratch, "wh"))
    run = lambda: feed_stream.run_upsert(spark, landing, wh, _master(spark), f"{wh.root}/ck", manifest=manifest)
    _parts(spark, landing, rows("a", [(1, "A"), (2, "N")], 1) + rows("b", [(1, "A"), (2, "A")], 1)
           + rows("c", [(2, "C")], 1) + rows("d", [(1, "D")], 2) + rows("e", [(1, "E")], 2), 2)
    run()
    assert {r["feed_file"]: r["outcome"] for r in feed_stream.deliveries(spark, wh, manifest).collect()} == {
        "a": "incomplete", "b": "refused", "c": "incomplete", "never": "incomplete", "d": "unannounced", "e": "unannounced"}
    announce(("d", 1, at(4)))
    _parts(spark, landing, rows("a", [(3, "M"), (4, "beyond")], 5) + rows("a", [(1, "A")], 5), 1)
    run()
    cut = lambda hour: at(hour)
    assert sorted(map(tuple, feed_stream.deliveries(spark, wh, manifest).collect())) == [
        ("a", "applied", 4, 0, cut(5), 1, 2), ("b", "refused", 2, 0, cut(1), None, None), ("c", "incomplete", 1, 1, None, None, None),
        ("d", "applied", 1, 0, cut(4), 0, 1), ("e", "unannounced", 1, None, None, None, None),
        ("never", "incomplete", 0, 4, None, None, None)]
    assert "beyond" not in {r["identifier"] for r in refresh.merged_master(spark, wh).collect()}


def _by_runs(spark, wh, feed, master, files):
    """The masters and actions after each file, with one refresh for each."""
    out = []
    for name, landed in files:
        result = refresh.run_refresh(spark, feed.where(F.col("feed_file") == name).dropDuplicates(["line_no"]), wh,
                                     landed, initial_master=master, carry_history=True)
        if result.status == "ok":
            out.append([as_bag(refresh.merged_master(spark, wh, history=history).collect()) for history in (False, True)])
    return out


def test_one_pass_equals_one_run_per_file(spark, scratch):
    """Random files over few keys: every master in between, and every refusal, must agree."""
    rng = random.Random(4)
    rows, files = [], []
    for n in range(9):
        name = f"{n}.csv"
        files.append((name, DAY + dt.timedelta(hours=n)))
        keys = [rng.choice("ABC")] * 2 if n % 3 == 2 else rng.sample("ABCDEFGHIJ", 4)
        for line, key in enumerate([*keys, ""] + ([f"N{n}"] * 2 if n % 2 else []), 1):
            rows.append(_feed_row(name, line, key, rng.choice(["", " ", "x", "y"]), rng.choice(["", "1.5", "2.0"]), landed=n))
    feed = spark.createDataFrame(rows, feed_stream.FEED_SCHEMA)
    master = _master(spark).unionByName(_master(spark).where("identifier = 'A'").withColumn("id", F.lit(8).cast("long")))
    want = _by_runs(spark, Warehouse(os.path.join(scratch, "each")), feed, master, files)
    wh = Warehouse(os.path.join(scratch, "once"))
    result = replay.replay(spark, feed, master, wh, order="landed")
    numbers = [r.master_version for r in result.runs if r.status == "ok"]
    assert 2 <= len(numbers) < len(files)
    assert [[as_bag(refresh.merged_master(spark, wh, v, history).collect()) for history in (False, True)] for v in numbers] == want


def test_a_batch_reads_only_earlier_records_of_its_own_files(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    run = lambda: feed_stream.run_ingest(spark, landing, root, f"{root}-ck", outputs=("counts",))
    _parts(spark, landing, [_feed_row("a.csv", 1, "A", "Alpha")], 1)
    run()
    (stored,) = [os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/raw") for name in names if name.endswith(".parquet")]
    with open(os.path.join(os.path.dirname(stored), "broken.parquet"), "w") as out:
        out.write("made up for the test: reading this file fails")
    _parts(spark, landing, [_feed_row("b.csv", 1, "B", "Bravo")], 1)
    run()
    assert {r["feed_file"] for r in feed_stream.read_output(spark, root, "counts").collect()} == {"a.csv", "b.csv"}


def test_a_drained_stream_writes_the_master_once(spark, scratch, landed):
    manifest, wh = os.path.join(scratch, "manifest"), Warehouse(os.path.join(scratch, "wh"))
    spark.createDataFrame([(name, len(rows), DAY) for name, rows in FILES.items()], feed_stream.MANIFEST_SCHEMA).write.parquet(manifest)
    feed_stream.run_upsert(spark, landed, wh, _master(spark), f"{wh.root}/ck", files_per_batch=1, manifest=manifest)
    versions = snapshots.committed_versions(spark, wh.master)
    assert len(versions) == 3
    assert [v for v in versions if os.path.exists(f"{snapshots.snapshot_path(wh.master, v)}/data")] == versions[-1:]


def test_touched_rows_are_stored_once_with_all_their_states(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    replay.replay(spark, _feed(spark), _master(spark), wh)
    last = snapshots.latest_version(spark, wh.master)
    touched = spark.read.parquet(f"{snapshots.snapshot_path(wh.master, last)}/touched")
    assert touched.count() == touched.select("id").distinct().count() < snapshots.read_states(spark, wh.master, last).count()


def test_a_drained_stream_appends_its_batches_together(spark, scratch, landed):
    root = os.path.join(scratch, "out")
    feed_stream.run_ingest(spark, landed, root, f"{root}-ck", outputs=("staging",), files_per_batch=1)
    assert len(os.listdir(f"{root}-ck/kept/batches")) > 1
    assert len([name for name in os.listdir(f"{root}/staging") if name.startswith("epoch=")]) == 1
    assert feed_stream.read_output(spark, root, "staging").count() == 9


def test_an_append_that_was_cut_off_is_redone_with_the_same_batches(spark, scratch, landed, monkeypatch):
    root = os.path.join(scratch, "out")
    run = lambda: feed_stream.run_ingest(spark, landed, root, f"{root}-ck", outputs=("diagnostics",), files_per_batch=1)
    write = feed_stream.stream_outputs

    def stop(records):
        write(records)["diagnostics"].write.parquet(f"{root}/diagnostics/epoch=000000004")
        raise RuntimeError("made-up crash for the test")

    monkeypatch.setattr(feed_stream, "stream_outputs", stop)
    with pytest.raises(RuntimeError):
        run()
    monkeypatch.setattr(feed_stream, "stream_outputs", write)
    spark.createDataFrame([_feed_row("late.csv", 1, "L", "Late", "n/a")], feed_stream.FEED_SCHEMA).coalesce(1).write.parquet(
        os.path.join(scratch, "landing", "005_late.csv"))
    run()
    assert sorted((r["feed_file"], r["column_name"]) for r in feed_stream.read_output(spark, root, "diagnostics").collect()) == [
        ("f4.csv", "id"), ("f4.csv", "latitude_deg"), ("late.csv", "latitude_deg")]


def test_a_restarted_stream_stores_what_it_drained_together(spark, scratch, landed):
    manifest, wh = os.path.join(scratch, "manifest"), Warehouse(os.path.join(scratch, "wh"))
    spark.createDataFrame([(name, len(rows), DAY) for name, rows in FILES.items()], feed_stream.MANIFEST_SCHEMA).write.parquet(manifest)

    def crash(name):
        raise RuntimeError("made-up crash for the test")

    run = lambda before_publish=None: feed_stream.run_upsert(
        spark, landed, wh, _master(spark), f"{wh.root}/ck", files_per_batch=1, manifest=manifest, before_publish=before_publish)
    with pytest.raises(RuntimeError):
        run(crash)
    run()
    assert {name for _, folders, _ in os.walk(f"{wh.root}/landed") for name in folders if name.startswith("epoch=")} == {"epoch=4"}
    assert len(snapshots.committed_versions(spark, wh.master)) == 3


def test_only_files_that_were_sent_again_are_searched_for_copies(spark):
    row = lambda file, line: _feed_row(file, line, f"K{line}", "Name")
    rows = [row("once", 1), row("once", 2), row("again", 1), row("again", 2), row(None, 1)]
    feed = spark.createDataFrame([*rows, row("again", 1), row(None, 1)], feed_stream.FEED_SCHEMA)
    assert as_bag(distinct_files(feed).collect()) == as_bag(rows)


def test_a_stream_reads_landed_files_without_copying_them(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, ["f1.csv"])
    # Made-up folder names with characters that addresses encode or that make a path a pattern.
    _land(spark, os.path.join(landing, "a+b [1] 50%25"), ["f2.csv", "f4.csv"])
    root = os.path.join(scratch, "out")
    for pattern in (f"{landing}/{{*,*/*}}/*.parquet", f"{landing}/{{*,*/*}}/*.parquet"):
        feed_stream.run_ingest(spark, pattern, root, f"{root}-ck", files_per_batch=1)
        counts = {r["feed_file"]: r["records"] for r in feed_stream.read_output(spark, root, "counts").collect()}
        assert counts == {"f1.csv": 3, "f2.csv": 3, "f4.csv": 2}
    assert not [name for _, _, names in os.walk(f"{root}-ck/kept") for name in names if name.endswith(".parquet")]


def test_a_stream_takes_columns_from_the_names_of_landed_folders(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    spark.createDataFrame(_rows("f1.csv") + _rows("f2.csv"), feed_stream.FEED_SCHEMA).write.partitionBy("feed_file").parquet(landing)
    feed_stream.run_ingest(spark, landing, root, f"{root}-ck")
    counts = {r["feed_file"]: r["records"] for r in feed_stream.read_output(spark, root, "counts").collect()}
    assert counts == {"f1.csv": 3, "f2.csv": 3}

"""The command line runs a refresh and a replay against the smallest tables."""

from __future__ import annotations

import json
import os

from tarmac.__main__ import main
from tarmac.plans import refresh
from tarmac.plans.refresh import Warehouse


def test_refresh_and_replay_commands(spark, data_root, scratch, capsys):
    tables = f"{data_root}/sf0.001"
    wh = os.path.join(scratch, "wh")
    code = main(["refresh", "--tables", tables, "--warehouse", wh,
                 "--snapshot-date", "2026-03-01", "--run-ts", "2026-03-02 00:00:00"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and report["status"] == "ok" and report["master_version"] == 1
    assert report["staged"] + report["rejected"] == report["records"]
    master = refresh.merged_master(spark, Warehouse(wh))
    assert master.where("action = 'insert'").count() == report["inserted"]
    code = main(["replay", "--tables", tables, "--warehouse", os.path.join(scratch, "wh2")])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert code == 0 and report["runs"] >= 1

"""Command line: run a refresh, a replay, a CSV refresh or the stream.

    spark-submit --py-files tarmac.zip -m tarmac refresh \\
        --tables /data/airports --warehouse hdfs:///wh/airports \\
        --snapshot-date 2026-03-01 --run-ts "2026-03-02 00:00:00"

``--tables`` is a folder with ``airport_feed.parquet`` and ``airport_master.parquet``
(and ``feed_files``-style CSV files under ``--landing`` for ``csv-refresh``).
The master is read from the warehouse when it already holds a published
snapshot, else from ``--tables``.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from tarmac.plans import csv_refresh, refresh, replay
from tarmac.plans.refresh import Warehouse
from tarmac.sources import csv_folder
from tarmac.sources.feed import feed_records, read_table
from tarmac.streaming import feed_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="stage one snapshot date and merge it")
    run.add_argument("--snapshot-date", required=True)
    run.add_argument("--run-ts", default=None, help="defaults to now, whole seconds")
    run.add_argument("--first-id", type=int, default=None)
    run.add_argument("--unordered-ids", action="store_true",
                     help="number new rows without a global sort (large first loads)")
    rep = sub.add_parser("replay", help="apply every landed file in order")
    rep.add_argument("--order", choices=sorted(replay.ORDERS), default="snapshot")
    csv = sub.add_parser("csv-refresh", help="apply raw CSV files from a landing folder")
    csv.add_argument("--landing", required=True)
    stream = sub.add_parser("stream", help="apply everything that has landed, then stop")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--files-per-batch", type=int, default=None)
    stream.add_argument("--manifest", default=None, help="Parquet table of feed_file, records and announced_at")
    for p in (run, rep, csv, stream):
        p.add_argument("--tables", required=True)
        p.add_argument("--warehouse", required=True)
    return parser


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName(f"tarmac-{args.command}").getOrCreate()
    wh = Warehouse(args.warehouse)
    master = read_table(spark, args.tables, "airport_master")
    if args.command == "refresh":
        records = feed_records(read_table(spark, args.tables, "airport_feed"), args.snapshot_date)
        result = refresh.run_refresh(spark, records, wh, args.run_ts, initial_master=master,
                                     first_id=args.first_id,
                                     meta={"snapshot_date": args.snapshot_date},
                                     key_order=not args.unordered_ids)
        print(json.dumps({"status": result.status, "records": result.records,
                          "rejected": result.rejected, "staged": result.staged,
                          "warnings": result.warnings, "updated": result.updated,
                          "inserted": result.inserted, "refused_keys": result.refused_keys, "first_refused_keys": result.failed_keys[:20],
                          "master_version": result.master_version}))
        return 0 if result.status == "ok" else 2
    if args.command == "replay":
        result = replay.replay(spark, read_table(spark, args.tables, "airport_feed"), master,
                               wh, order=args.order)
    elif args.command == "csv-refresh":
        landed = csv_folder.landing_times(spark, args.landing)
        result = csv_refresh.csv_replay(spark, args.landing, landed, master, wh)
    else:
        feed_stream.run_upsert(spark, args.landing, wh, master, args.checkpoint,
                               files_per_batch=args.files_per_batch, manifest=args.manifest)
        report = {"failed": feed_stream.failed_files(spark, wh)}
        if args.manifest:
            report["waiting"] = [row["feed_file"] for row in feed_stream.deliveries(spark, wh, args.manifest).where(
                "outcome in ('incomplete', 'unannounced')").select("feed_file").collect()]
        print(json.dumps(report))
        return 0
    print(json.dumps({"runs": len(result.runs), "failed": result.failed}))
    return 0


if __name__ == "__main__":
    sys.exit(main())

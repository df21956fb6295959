"""Web archive records, and a fixity audit of archive replicas by Merkle trees.

Each record is hashed once. Records that start in the same 64 KiB of a file
hash together to a leaf, and sixteen neighbouring nodes to their parent, up to
one root for a file. Two replicas are compared from the roots down, and only
below nodes that differ, so sound branches are never looked at again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

FILE_BYTES = 256 << 20
RANGE_BYTES = 64 << 10
FAN_OUT = 16


def records(pages: DataFrame, file_bytes: int = FILE_BYTES, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pages as WARC response records: warc_file, offset, page_id and record.

    Pages are dealt by hash to files of about ``file_bytes``; offsets count
    bytes from a file's start. A NULL url or html counts as empty, and pages with a NULL
    page_id are kept. Repeated pages give a record each. ``captured`` is the
    WARC-Date of all records, since pages don't carry one.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length(html), F.lit("\r\n\r\n"), html)
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), url, F.lit("\r\nWARC-Record-ID: <urn:sha256:"),
                    F.sha2(F.concat_ws("\n", F.col("page_id"), url), 256),
                    F.lit(f">\r\nWARC-Date: {captured}\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "))
    built = pages.select("page_id", F.concat(head, F.octet_length(http), F.lit("\r\n\r\n"), http, F.lit("\r\n\r\n")).alias("record"))
    total = pages.agg(F.sum(F.octet_length(html) + F.octet_length(url) + 400)).first()[0] or 0
    files = -(-total // file_bytes) or 1
    placed = built.withColumn("warc_file", F.format_string("part-%05d.warc", F.expr(
        f"pmod(if(page_id is null, xxhash64(record), xxhash64(page_id)), {files})")))
    # Equal pages lie side by side, each behind the last by its length.
    keyed = placed.withColumn("key", F.xxhash64("page_id", "record")).withColumn(
        "copy", F.expr("row_number() over (partition by warc_file, key order by page_id)"))
    starts = placed.select("warc_file", "page_id", F.xxhash64("page_id", "record").alias("key"), F.octet_length("record").alias("bytes")).withColumn(
        "start", F.expr("sum(bytes) over (partition by warc_file order by page_id, key "
                        "rows between unbounded preceding and current row) - bytes")).groupBy("warc_file", "key").agg(F.min("start").alias("start"))
    return keyed.join(starts, ["warc_file", "key"]).select(
        "warc_file", (F.col("start") + (F.col("copy") - 1) * F.octet_length("record")).alias("offset"), "page_id", "record")


def _leaves(archive: DataFrame) -> DataFrame:
    return archive.where("warc_file is not null and offset is not null").select(
        "warc_file", F.col("offset").cast("long"), F.sha2(F.coalesce("record", F.lit("")), 256).alias("digest"))


def _nodes(rows: DataFrame, order: str, node: str) -> DataFrame:
    """Parents of ordered rows; a parent covers a bounded range, so its rows are few."""
    return rows.groupBy("warc_file", F.expr(node).alias("node")).agg(
        F.sha2(F.to_json(F.sort_array(F.collect_list(F.struct(order, "digest")))), 256).alias("digest"))


def _differing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys whose digests differ or that one side lacks."""
    return left.withColumnRenamed("digest", "expected").join(
        right.withColumnRenamed("digest", "found"), ["warc_file", key], "full").where("not (expected <=> found)")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Every record that a replica holds otherwise than the primary.

    Both hold warc_file, offset and record. Returns warc_file, offset, damage
    (altered, missing or extra) and both SHA-256 digests. Sound replicas and
    two empty ones give no rows. Rows with a NULL file or offset take no part;
    a NULL record counts as an empty one, and of records that share an offset
    one digest stands for all. Other columns are ignored.
    """
    one = lambda df: df.groupBy("warc_file", "offset").agg(
        F.sha2(F.to_json(F.sort_array(F.collect_set("digest"))), 256).alias("joint"), F.min("digest").alias("digest"),
        F.count(F.lit(1)).alias("n")).select("warc_file", "offset", F.when(F.col("n") > 1, F.col("joint")).otherwise(F.col("digest")).alias("digest"))
    sides = [stored(one(_leaves(side)), "digests") for side in (primary, replica)]
    trees = [[stored(_nodes(side, "offset", f"offset div {RANGE_BYTES}"), "nodes")] for side in sides]
    reach = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides) // RANGE_BYTES
    while reach:
        for tree in trees:
            tree.append(stored(_nodes(tree[-1], "node", f"node div {FAN_OUT}"), "nodes"))
        reach //= FAN_OUT
    levels = list(zip(*trees, strict=True))
    suspect = _differing(*levels[-1], "node").select("warc_file", "node")
    for left, right in reversed(levels[:-1]):
        parents = suspect.withColumnRenamed("node", "parent")
        below = [side.withColumn("parent", F.expr(f"node div {FAN_OUT}")).join(
            parents, ["warc_file", "parent"], "left_semi").drop("parent") for side in (left, right)]
        suspect = stored(_differing(*below, "node").select("warc_file", "node"), "suspects")
    below = [side.withColumn("node", F.expr(f"offset div {RANGE_BYTES}")).join(
        suspect, ["warc_file", "node"], "left_semi").drop("node") for side in sides]
    return _differing(*below, "offset").select(
        "warc_file", "offset", F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra")
        .otherwise("altered").alias("damage"), "expected", "found")

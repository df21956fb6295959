"""Hard negatives: rows of another label that score close to an anchor's positives.

Anchors meet all rows in tiles. A tile's scores are an integer matrix product,
taken by Strassen's recursion: seven half-sized products instead of eight, on
tiles padded with zeros, with all additions in 64-bit integers. A first pass
keeps each anchor's best rows of its own label; their scores set the windows
from which a second pass keeps the best rows of other labels. What a tile keeps
is a short sorted list, and lists of one anchor merge in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

#: Anchors and rows of a tile; tasks hold one tile's vectors, and scores for ``_SCORED_AT_ONCE`` anchors.
TILE_ANCHORS = 8_192
TILE_ROWS = 8_192
_SCORED_AT_ONCE = 256
_LEAF = 32
_NONE = np.iinfo(np.int64).min


def _leaf_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``; in doubles where they hold every sum exactly, which is much faster."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices, exact as long as it fits 64 bits."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= _LEAF:
        return _leaf_product(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _ranked_scores(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool) -> Iterator[tuple[slice, np.ndarray]]:
    """Keys that order an anchor's rows by score and then by smaller id; rows are sorted by id.

    Rows of the wrong label and the anchor itself have the key ``_NONE``.
    """
    own, there = np.stack(anchors["vector"].to_list()), np.stack(rows["vector"].to_list()).T
    labels, ids, n = rows["label"].to_numpy(), rows["vec_id"].to_numpy(), len(rows)
    for first in range(0, len(anchors), _SCORED_AT_ONCE):
        part = slice(first, min(first + _SCORED_AT_ONCE, len(anchors)))
        keys = strassen(own[part], there) * n + np.arange(n - 1, -1, -1)
        fits = (anchors["label"].to_numpy()[part, None] == labels) == same_label
        yield part, np.where(fits & (anchors["vec_id"].to_numpy()[part, None] != ids), keys, _NONE)


def _positives(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        if len(anchors) and len(rows):
            rows, n = rows.sort_values("vec_id"), len(rows)
            for part, keys in _ranked_scores(anchors, rows, True):
                best = np.partition(keys, n - k, axis=1)[:, -k:] if n > k else keys
                anchor, place = np.nonzero(best != _NONE)
                best = best[anchor, place]
                found.append(pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[part][anchor],
                                           "positive_id": rows["vec_id"].to_numpy()[n - 1 - best % n], "positive_score": best // n}))
        return pd.concat(found)
    return run


def _negatives(k: int, low: int, high: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]

    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({name: [] for name in names}, dtype="int64")]
        if len(anchors) and len(rows):
            rows, n = rows.sort_values("vec_id"), len(rows)
            ids = rows["vec_id"].to_numpy()
            for part, keys in _ranked_scores(anchors, rows, False):
                keys.sort(axis=1)
                for anchor, ranked in zip(anchors.iloc[part].itertuples(), keys, strict=True):
                    scores = np.array([p["positive_score"] for p in anchor.positives])
                    # 100 * negative lies between low * positive and high * positive, both included.
                    least, most = -(-low * scores // 100), high * scores // 100
                    ends = np.searchsorted(ranked, (most + 1) * n)
                    starts = np.maximum(np.searchsorted(ranked, least * n), ends - k)
                    for positive, start, end in zip(anchor.positives, starts, ends, strict=True):
                        if start < end:
                            best = ranked[start:end]
                            found.append(pd.DataFrame({
                                "anchor_id": anchor.vec_id, "positive_id": positive["positive_id"],
                                "positive_score": positive["positive_score"], "negative_id": ids[n - 1 - best % n], "negative_score": best // n}))
        return pd.concat(found)
    return run


def _best(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
    """Merge the short lists of all tiles: the first ``k`` rows of each key, numbered in ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best negatives whose scores are near enough.

    Both tables hold vec_id, label (whole numbers) and vector, an array of
    whole numbers whose products sum to less than 2**49. A score is an inner
    product; higher ones come first, and of equal ones the smaller vec_id. The
    positives of an anchor are its first ``positives`` other rows of the same
    label. Negatives have another label and score ``low`` to ``high`` percent
    of the positive, both included, which no score does if the positive's is
    negative. Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.

    Rows with a NULL in any of the three columns or within the vector take no
    part, nor do pairs of different length. Repeated anchors count once, and a
    repeated row as often as it occurs. Other columns are ignored. Empty tables
    and anchors without positives give no rows.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).where(
        "vec_id is not null and label is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)"
    ).withColumn("width", F.size("vector"))
    rows, asked = usable(rows), stored(usable(anchors).dropDuplicates(["vec_id"]), "anchors")
    blocks, parts = max(1, -(-asked.count() // TILE_ANCHORS)), max(1, -(-rows.count() // TILE_ROWS))
    tile = ["block", "part", "width"]
    spread = rows.withColumn("part", F.expr(f"pmod(xxhash64(vec_id, vector), {parts})")).withColumn(
        "block", F.expr(f"explode(sequence(0, {blocks - 1}))")).groupBy(tile)

    def tiles(anchors: DataFrame, keep: Callable, schema: str) -> DataFrame:
        dealt = anchors.withColumn("block", F.expr(f"pmod(xxhash64(vec_id), {blocks})").cast("int")).withColumn(
            "part", F.expr(f"explode(sequence(0L, {parts - 1}L))"))
        return dealt.groupBy(tile).cogroup(spread).applyInPandas(keep, schema)

    ids = "anchor_id long, positive_id long, positive_score long"
    best = stored(_best(tiles(asked, _positives(positives), ids), ["anchor_id"], "positive", positives), "positives")
    windows = asked.join(best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "vec_id")
    found = tiles(windows, _negatives(negatives, low, high), f"{ids}, negative_id long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")

"""Exact top-k inner-product search with ball trees.

Vectors are dealt to shards, and a ball tree over each shard bounds what any
vector below a node can score: centre product plus query norm times radius. A
search goes down the tree for many queries at once, the better child first, and
leaves a node's queries out as soon as the bound falls below their k-th score.

Every query first searches the shard it was dealt to. Its k-th score there
travels with it to the other shards, which return only what can still place.
Queries go in blocks and shards are of bounded size, so no task grows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

SHARD_ROWS = 16_384
LEAF_ROWS = 256
_NONE = np.iinfo(np.int64).min


class BallTree:
    """A tree over integer vectors; children halve a node along its widest direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        # Ranks break ties: of equal scores, the smaller id has the larger key.
        self.nodes = []
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        at, own = len(self.nodes), self.vectors[rows]
        centre = own.mean(axis=0)
        away = own - centre
        self.nodes.append([centre, float(np.sqrt((away**2).sum(axis=1).max())), rows, -1, -1])
        if len(rows) > LEAF_ROWS and self.nodes[at][1] > 0:
            far = away[(away**2).sum(axis=1).argmax()]
            side = np.argsort(away @ far, kind="stable")
            half = len(rows) // 2
            self.nodes[at][3:] = self._build(rows[side[:half]]), self._build(rows[side[half:]])
            self.nodes[at][2] = None
        return at

    def search(self, queries: np.ndarray, own_ids: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best ``k`` rows scoring ``least`` or more.

        Unused places have the lowest int64 as their score. A row with the query's own id is left out.
        """
        n = len(self.ids)
        queries = queries.astype(np.float64)
        norms = np.sqrt((queries**2).sum(axis=1))
        best = np.full((len(queries), k), _NONE)
        floor = np.where(least == _NONE, -np.inf, least.astype(np.float64))

        def bound(node: int, who: np.ndarray) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            top = queries[who] @ centre + norms[who] * radius
            return top + 1e-9 * (1 + norms[who] * (radius + np.sqrt(centre @ centre)))

        def visit(node: int, who: np.ndarray, top: np.ndarray) -> None:
            who = who[top >= floor[who]]
            if not len(who):
                return
            _, _, rows, left, right = self.nodes[node]
            if rows is None:
                to_left, to_right = bound(left, who), bound(right, who)
                first = to_left >= to_right
                for child, group, tops in ((left, first, to_left), (right, ~first, to_right),
                                           (right, first, to_right), (left, ~first, to_left)):
                    visit(child, who[group], tops[group])
                return
            for i in range(0, len(rows), 4 * LEAF_ROWS):
                part = rows[i:i + 4 * LEAF_ROWS]
                scores = np.rint(queries[who] @ self.vectors[part].T).astype(np.int64)
                keys = scores * n + (n - 1 - part)
                keys[(self.ids[part][None] == own_ids[who][:, None]) | (scores < floor[who][:, None])] = _NONE
                both = np.concatenate([best[who], keys], axis=1)
                best[who] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            low = best[who].min(axis=1)
            floor[who] = np.where(low == _NONE, floor[who], np.maximum(floor[who], low // n))

        everyone = np.arange(len(queries))
        visit(0, everyone, bound(0, everyone))
        found = best != _NONE
        return np.where(found, best // n, _NONE), self.ids[n - 1 - best % n]


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Search one shard with one block of queries."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if not len(queries) or not len(rows):
            return empty
        width = lambda frame: frame["vector"].map(len).to_numpy()
        parts = [empty]
        # Vectors of another length than a query's cannot be multiplied with it.
        for size in np.unique(width(queries)):
            own, there = queries[width(queries) == size], rows[width(rows) == size]
            if len(there) and size:
                tree = BallTree(there["vec_id"].to_numpy(), np.stack(there["vector"].to_list()))
                ids = own["vec_id"].to_numpy()
                scores, found = tree.search(np.stack(own["vector"].to_list()), ids, k, own["least"].to_numpy())
                some = scores != _NONE
                parts.append(pd.DataFrame({"query_id": np.repeat(ids, some.sum(axis=1)),
                                           "vec_id": found[some], "score": scores[some]}))
        return pd.concat(parts)

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best vectors.

    Both tables hold vec_id, unique, and vector, an array of
    whole numbers whose products sum to less than 2**53 / ``shard_rows``. Scores
    are inner products; of equal scores the smaller vec_id ranks first, and a
    query is never its own candidate. A query with fewer than ``k`` candidates
    returns all of them. Rows with a NULL id or vector take no part, nor do
    pairs of different length. Repeated queries are answered once. Empty
    tables give no rows; other columns are ignored.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(
        "vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks_each = max(1, shards // 8)
    home = F.expr(f"pmod(xxhash64(vec_id), {shards})")
    rows = usable(vectors).withColumn("shard", home)
    asked = usable(queries).dropDuplicates(["vec_id"]).withColumn("home", home).withColumn(
        "block", F.expr(f"pmod(xxhash64(vec_id, 1), {blocks_each})"))
    schema = "query_id long, vec_id long, score long"

    def search(queries: DataFrame) -> DataFrame:
        # Each block of queries meets each shard: the shard travels once for every block.
        shards_again = rows.withColumn("block", F.expr(f"explode(sequence(0L, {blocks_each - 1}L))"))
        return queries.groupBy("shard", "block").cogroup(shards_again.groupBy("shard", "block")).applyInPandas(
            _search(k), schema)

    first = stored(search(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(_NONE))), "home")
    if shards == 1:
        found = first
    else:
        kth = first.groupBy("query_id").agg(F.min("score").alias("low"), F.count(F.lit(1)).alias("n"))
        bounded = asked.join(kth, asked.vec_id == kth.query_id, "left").withColumn(
            "least", F.when(F.col("n") >= k, F.col("low")).otherwise(F.lit(_NONE)))
        abroad = bounded.withColumn("shard", F.expr(f"explode(sequence(0L, {shards - 1}L))")).where("shard != home")
        found = first.unionByName(search(abroad.select("vec_id", "vector", "least", "shard", "block")))
    return found.withColumn("rank", F.expr(
        "row_number() over (partition by query_id order by score desc, vec_id)")).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score")


def quantised(embedding: str = "embedding", steps: int = 64) -> F.Column:
    """An embedding in whole steps of 1/``steps``; NULL if a component is NULL or not finite."""
    bad = f"exists({embedding}, x -> x is null or isnan(x) or abs(double(x)) = double('Infinity'))"
    return F.expr(f"case when not {bad} then transform({embedding}, x -> floor({steps} * double(x))) end")

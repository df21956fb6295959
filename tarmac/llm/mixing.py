"""Mixing sources to target weights by pivotal rounding.

Every document of a source is due the same number of copies, usually a
fraction. Pivotal rounding settles the fractions two documents at a time:
words move from one to the other, in a direction drawn so that each keeps its
expected number of copies, until one of them reaches a whole number. The
source's total never changes on the way, whatever is drawn.

The rounding runs as a reduction tree: each block of a source's documents
settles all but one, and the ones left over form the next level's blocks. In the
last block the last document is rounded, and shorter ones change sides until
what that added or took away is made up for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target: the total size shared by weight, within each source's limit.

    Sources in code-point order, NULL last, take the weights in turn. A target
    stops at ``most_copies`` times its source's size; what that frees goes to the
    others by weight. Sorted by the share at which they reach their limits, the
    limited sources are a prefix, so one running sum finds them.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    share = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    named = totals.selectExpr(
        "*", "row_number() over (order by source nulls last) - 1 as turn").withColumn("weight", share)
    limited = named.withColumn("limit", F.col("source_size") * float(most_copies)).selectExpr(
        "*", "limit / weight as full_at", "sum(source_size) over () as total",
        "coalesce(sum(limit) over (order by limit / weight, turn rows between unbounded preceding and 1 preceding), 0D) as used",
        "sum(weight) over (order by limit / weight, turn rows between current row and unbounded following) as open")
    # The first source that the even share leaves below its limit fixes the share of all after it.
    level = "min(case when (total - used) / open <= full_at then struct(full_at, turn, (total - used) / open as share) end) over ()"
    return limited.selectExpr("*", f"{level} as level").selectExpr(
        "source", "source_size", "least(limit, weight * level.share) as target")


def _make_up(size: list[int], part: list[float], excess: float) -> None:
    """Drop or add the largest documents that fit into ``excess`` words until none does."""
    taken = 1.0 if excess > 0 else 0.0
    excess = abs(excess)
    for k in sorted((k for k in range(len(size)) if part[k] == taken), key=lambda k: -size[k]):
        if size[k] <= excess:
            part[k] = 1.0 - taken
            excess -= size[k]


def _round(block: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Settle all of a block's open copy numbers but one, or all in the last block."""
    block = block.sort_values(["order", "doc_id", "size"], kind="stable", ignore_index=True)
    random = np.random.Generator(np.random.PCG64(int(block["order"].iloc[0]) & (2**63 - 1)))
    draws = random.random(len(block)).tolist()
    size, part = block["size"].tolist(), block["part"].tolist()
    done = [False] * len(block)
    one = None
    for two in range(len(block)):
        if one is None:
            one = two
            continue
        # Words that may move: up fills the first or empties the second, down the other way round.
        up = min((1 - part[one]) * size[one], part[two] * size[two])
        down = min(part[one] * size[one], (1 - part[two]) * size[two])
        move = up if draws[two] * (up + down) < down else -down
        part[one] += move / size[one]
        part[two] -= move / size[two]
        settled = []
        for k in (one, two):
            if part[k] < 1e-9 or part[k] > 1 - 1e-9:
                part[k] = float(part[k] > 0.5)
                done[k] = True
            else:
                settled.append(k)
        one = settled[0] if settled else None
    if last and one is not None:
        rounded = float(draws[one] < part[one])
        excess = (rounded - part[one]) * size[one]
        part[one], done[one] = rounded, True
        _make_up(size, part, excess)
    return block.assign(part=part, done=done)


def _rounding(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        return _round(block, last)

    return settle


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES,
        row_key: str | None = None) -> DataFrame:
    """doc_id, source, size, source_size, target, copies and taken for every document.

    size counts words; target is the words due to the document's source; taken
    is copies times size, at most ``most_copies`` times. The same table gives the
    same mix. NULL and blank texts have size 0 and no copies. NULL sources are a
    source of their own, last in order. Repeated rows are separate documents;
    an empty table gives no rows, and other columns are ignored, but for
    ``row_key``: a column to pass on, which tells apart rows with equal ids.
    """
    carried = [row_key] if row_key else []
    sizes = documents.select(*carried, "doc_id", F.col("source").cast("string").alias("source"),
                             word_count(F.col("text").cast("string")).alias("size"))
    sizes = stored(sizes, "sizes")
    targets = source_targets(sizes, weights, most_copies)
    due = sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets,
                     sizes.source.eqNullSafe(targets.source)).drop(targets.source)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = stored(due.withColumn("rate", rate).selectExpr(
        *carried, "doc_id", "source", "size", "source_size", "target",
        "case when size = 0 then 0L else floor(rate + 1e-9) end as whole",
        "case when size = 0 then 0D else greatest(rate - floor(rate + 1e-9), 0D) end as part",
        "xxhash64(doc_id, source, size) as order"), "due")

    settled = rows.where("part <= 1e-9").selectExpr("* except (part, order)", "0D as part")
    remaining = rows.where("part > 1e-9")
    largest = remaining.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    schema = remaining.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ", done boolean"
    while largest:
        blocks = -(-largest // BLOCK_ROWS)
        # Hashed anew at each level, so that what is left over spreads again.
        key = F.expr(f"pmod(xxhash64(order, {largest}), {blocks})")

        level = stored(remaining.groupBy("source", key.alias("block")).applyInPandas(
            _rounding(blocks == 1), schema), "rounded")
        settled = settled.unionByName(level.where("done").selectExpr("* except (part, order, done)", "part"))
        remaining = level.where("not done").drop("done")
        largest = blocks if blocks > 1 else 0
    return settled.withColumn("copies", F.col("whole") + F.col("part").cast("long")).selectExpr(
        *carried, "doc_id", "source", "size", "source_size", "target", "copies", "copies * size as taken")

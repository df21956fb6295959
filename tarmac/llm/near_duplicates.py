"""Near-duplicate documents by min-max hashing.

A document is the set of its distinct five-word shingles. One pass hashes each
set under 80 permutations and keeps both the smallest and the largest value of
each, 160 signature values for 80 hash evaluations. Forty bands of four values
bring similar documents together: a pair at the threshold shares no band once
in four million cases.

Documents with equal sets collapse into a class first, so copies cost nothing
further. Within a band's bucket, every class is compared on full sets with the
bucket's smallest one. That joins nearly all groups; the classes it leaves
apart from their bucket's main component are then compared with all of the
bucket's other classes, many at a time against an index of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import text_arrays as TA
from tarmac.llm.components import connected_components
from tarmac.llm.tables import stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PERMUTATIONS = 80
BAND_PERMUTATIONS = 2
#: Documents that a comparing task holds, and that it streams past them, for one team.
HELD_PER_TASK = 500
OTHERS_PER_TASK = 20_000
_BLOCK = 1 << 13


def _row_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in TA.chunks(texts):
        starts, ends, rows = TA.words(data, offsets)
        hashes, first = TA.row_shingles(TA.span_hashes(data, starts, ends), rows, SHINGLE_WORDS)
        for i in range(len(first) - 1):
            row = np.sort(hashes[first[i]:first[i + 1]])
            yield row[np.concatenate([[True], row[1:] != row[:-1]])] if len(row) else row


def min_max_signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation, side by side."""
    low = np.full(len(factors), 2**64 - 1, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        values = factors[:, None] * shingles[None, i:i + _BLOCK]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.stack([low, high], axis=1)


def _factors() -> np.ndarray:
    random = np.random.Generator(np.random.PCG64(7))
    return random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _bands(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(-1, BAND_PERMUTATIONS * 2)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        key = TA.mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and the 40 band keys."""
    def sign(batches):
        factors = _factors()
        for batch in batches:
            sizes, keys, bands = [], [], []
            for row in _row_sets(batch.column(1)):
                sizes.append(len(row))
                if len(row):
                    again = TA.mix(row + np.uint64(0x632BE59BD9B4E019))
                    keys.append(row.sum(dtype=np.uint64).tobytes() + again.sum(dtype=np.uint64).tobytes())
                    bands.append(_bands(min_max_signature(row, factors)))
                else:
                    keys.append(None)
                    bands.append(np.empty(0, np.int64))
            ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            flat = np.concatenate(bands) if bands else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                names=["doc_id", "n_shingles", "set_key", "bands"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


class _Block:
    """A few documents' sets, held to find which of them a further set is similar to."""

    def __init__(self, ids: list[int], sets: list[np.ndarray]):
        self.ids, self.sizes = np.array(ids, np.int64), np.array([len(x) for x in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owners = shingles[order], owners[order]
        self.joined = np.arange(len(sets))

    def links(self, shingles: np.ndarray) -> np.ndarray:
        """The held documents that share enough with ``shingles``; they become one group."""
        first = np.searchsorted(self.shingles, shingles, "left")
        count = np.searchsorted(self.shingles, shingles, "right") - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        shared = np.bincount(self.owners[at], minlength=len(self.ids))
        near = np.flatnonzero((shared > 0) & (
            100 * shared >= SIMILARITY_PERCENT * (self.sizes + len(shingles) - shared)))
        groups = np.unique(self.joined[near])
        if len(groups) > 1:
            self.joined[np.isin(self.joined, groups)] = groups[0]
        return near

    def own_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each held document with the first of its group."""
        return self.ids, self.ids[self.joined]


def _confirmed(wanted: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents found similar on full sets.

    ``wanted`` (team, part, other, id) says what to compare: within a team's
    part, every document marked ``other`` with every one not so marked. The
    latter arrive first and are held; the others stream past them. A document
    similar to several held ones gives one link, and the held ones are linked
    to each other, so the links never outnumber the documents compared.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))
    rows = (wanted.join(texts, "id").repartition("team", "part")
            .sortWithinPartitions("team", "part", "other").select("team", "part", "other", "id", "text"))

    def compare(batches):
        team, ids, sets, block = None, [], [], None
        pack = lambda a, b: pa.RecordBatch.from_arrays(
            [pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
        for batch in batches:
            a, b = [], []
            columns = [batch.column(i).to_pylist() for i in range(4)]
            for own, part, other, doc, row in zip(*columns, _row_sets(batch.column(4)), strict=True):
                if (own, part) != team:
                    if block:
                        yield pack(*block.own_links())
                    team, ids, sets, block = (own, part), [], [], None
                if not other:
                    ids.append(doc)
                    sets.append(row)
                elif ids:
                    block = block or _Block(ids, sets)
                    near = block.links(row)
                    if len(near):
                        a.append(doc)
                        b.append(int(block.ids[near[0]]))
            yield pack(a, b)
        if block:
            yield pack(*block.own_links())

    return rows.mapInArrow(compare, "a long, b long").where("a != b")


def _with_heads(pairs: DataFrame) -> DataFrame:
    """What to compare so that each ``a`` meets its ``b``."""
    load = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / OTHERS_PER_TASK).alias("parts"))
    dealt = pairs.join(load, "b").select(F.col("b").alias("team"), "a", F.expr("pmod(xxhash64(a), parts)").alias("part"))
    return dealt.select("team", "part", F.lit(True).alias("other"), F.col("a").alias("id")).unionByName(
        dealt.select("team", "part", F.lit(False).alias("other"), F.col("team").alias("id")).distinct())


def _with_rest(placed: DataFrame) -> DataFrame:
    """What to compare so that classes left apart meet all others of their buckets.

    Buckets with the same main component make one team, so that classes that
    meet in many buckets are compared once. Large teams are cut both ways.
    """
    apart = placed.where("own != main").select(F.col("main").alias("team"), "id").distinct()
    with_apart = placed.where("own != main").select("band").distinct()
    others = placed.join(with_apart, "band", "left_semi").select(F.col("main").alias("team"), "id").distinct()
    parts = lambda rows, size, name: rows.groupBy("team").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))
    load = parts(apart, HELD_PER_TASK, "down").join(parts(others, OTHERS_PER_TASK, "across"), "team")
    held = apart.join(load, "team").select("team", "id", F.expr(
        "explode(transform(sequence(0L, across - 1), k -> pmod(xxhash64(id), down) * across + k))").alias("part"))
    passing = others.join(load, "team").select("team", "id", F.expr(
        "explode(transform(sequence(0L, down - 1), k -> k * across + pmod(xxhash64(id), across)))").alias("part"))
    return held.select("team", "part", F.lit(False).alias("other"), "id").unionByName(
        passing.select("team", "part", F.lit(True).alias("other"), "id"))


def _compatible(n: str, m: str) -> str:
    """Whether two set sizes allow the similarity at all."""
    return f"100 * least({n}, {m}) >= {SIMILARITY_PERCENT} * greatest({n}, {m})"


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their shingle sets share at least 75 % of their
    union; component_id is the smallest doc_id reachable over links and kept
    marks that document. Words are runs of non-white-space with ``A-Z`` in
    lower case. A text of fewer than five words is one shingle; NULL, empty
    and blank texts have none and stand alone. Rows without a doc_id are kept,
    with component_id NULL. Rows sharing a doc_id count as versions of one
    document. Other columns are ignored, and an empty table gives no rows.
    """
    signed = stored(signatures(documents), "signatures")
    with_set = signed.where("doc_id is not null and n_shingles > 0")
    classes = with_set.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    members = signed.drop("bands").join(classes, "set_key", "left")

    unique = classes.select(F.col("class_id").alias("doc_id"), "set_key")
    rows = (with_set.join(unique, ["doc_id", "set_key"], "left_semi")
            .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("band")))
    heads = (rows.groupBy("band").agg(F.min(F.struct("id", "n")).alias("head"), F.count(F.lit(1)).alias("size"))
             .where("size > 1").select("band", F.col("head.id").alias("head"), F.col("head.n").alias("head_n")))
    buckets = stored(rows.join(heads, "band"), "buckets")

    near_head = buckets.where(f"id != head and {_compatible('n', 'head_n')}").select(
        F.col("id").alias("a"), F.col("head").alias("b")).distinct()
    links = stored(_confirmed(_with_heads(near_head), documents), "confirmed")
    found = stored(connected_components(links), "components")

    # Classes that their bucket's smallest one did not draw in, against the rest of the bucket.
    part_of = lambda name, to: found.select(F.col("id").alias(name), F.col("component").alias(to))
    placed = stored(
        buckets.join(part_of("id", "own"), "id", "left").join(part_of("head", "main"), "head", "left")
        .select("band", "id", F.coalesce("own", "id").alias("own"), F.coalesce("main", "head").alias("main")), "placed")
    more = _confirmed(_with_rest(placed), documents)
    final = connected_components(links.unionByName(more))

    return members.join(final.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "class_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))

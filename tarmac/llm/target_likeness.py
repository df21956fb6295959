"""Rules for running text, and how much a text reads like a trusted collection.

Two multinomials over hashed words and word pairs are counted: one over all
documents, one over the trusted ones among them. A document's score is the mean
log-likelihood ratio of its words and pairs, trusted against all, so a long text
weighs no more than a short one. The verdict is a fixed threshold on that score;
nothing is drawn at random, and every document gets one.

Rare buckets say little, so each ratio is pulled towards one by pseudo-counts.
They also keep a text's own words from deciding its score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import text_arrays as TA

#: Up to this many trusted ids go to every executor, in some 200 MB; beyond it they and the texts are shuffled.
IDS_SENT = 8_000_000
BUCKETS = 1 << 17
PSEUDO_COUNT = 20.0
#: Mean log ratio from which a text passes. Ordinary texts score near zero, since most of a corpus is like them.
LEAST_RATIO = -0.03
LEAST_WORDS = 50
REPEAT_WINDOW = 3
MOST_REPEATED_PERCENT = 50

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PER_TEXT = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and of every pair of neighbouring words."""
    hashes, row = TA.span_hashes(data, starts, ends), np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    together = row[1:] == row[:-1]
    pairs = TA.mix(hashes[:-1] * np.uint64(0xA24BAED4963EE407) + hashes[1:])[together]
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[1:][together]])


def bucket_counts(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """bucket, target and raw: how often trusted documents, and all, use each bucket.

    Every document is counted, and every trusted one as the target too. No text
    is shuffled to find them while there are at most ``IDS_SENT``.
    """
    ids = trusted.select("doc_id", F.lit(True).alias("_trusted")).where("doc_id is not null").distinct()
    if ids.count() <= IDS_SENT:
        ids = F.broadcast(ids)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(ids, "doc_id", "left").select(
        "text", F.col("_trusted").isNotNull().alias("trusted"))

    def count(batches):
        target, raw = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            is_target = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in TA.chunks(batch.column(0)):
                bucket, row = _grams(data, *TA.words(data, offsets))
                raw += np.bincount(bucket, minlength=BUCKETS)
                target += np.bincount(bucket[is_target[first + row]], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(target[used]), pa.array(raw[used])],
                                         names=["bucket", "target", "raw"])

    return rows.mapInArrow(count, "bucket long, target long, raw long").groupBy("bucket").agg(
        F.sum("target").alias("target"), F.sum("raw").alias("raw"))


def train(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each bucket, over all documents.

    ``trusted`` names documents by doc_id. Without any, or without text, all
    ratios are zero and every text passes. At most ``BUCKETS`` small rows
    reach the driver, however large the corpus is.
    """
    counts = bucket_counts(documents, trusted).toArrow()
    at = counts["bucket"].to_numpy()
    target, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    target[at], raw[at] = counts["target"].to_numpy(), counts["raw"].to_numpy()
    if not target.sum():
        return np.zeros(BUCKETS, np.float32)
    expected = raw * (target.sum() / raw.sum())
    return np.log((target + PSEUDO_COUNT) / (expected + PSEUDO_COUNT)).astype(np.float32)


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's lines that hold a word and equal an earlier line of it."""
    starts = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[:len(starts)]
    ends = ends - (data[ends - 1] == 10)
    inside = np.concatenate([[0], np.cumsum(TA.IS_WORD[data])])
    worded = inside[ends] > inside[starts]
    starts, ends = starts[worded], ends[worded]
    row = np.searchsorted(offsets, starts, "right") - 1
    keys = TA.mix(TA.span_hashes(data, starts, ends, cased=True) + row.astype(np.uint64) * _PER_TEXT)
    _, first = np.unique(keys, return_index=True)
    size = len(offsets) - 1
    return np.bincount(row, minlength=size) - np.bincount(row[first], minlength=size)


def _repeated_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each row's words within windows that the row holds more than once."""
    flags = np.zeros(len(starts), bool)
    n = len(starts) - REPEAT_WINDOW + 1
    if n > 0:
        hashes, row = TA.span_hashes(data, starts, ends, cased=True), np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        windows = row[:n].astype(np.uint64) * _PER_TEXT
        for k in range(REPEAT_WINDOW):
            windows = windows * np.uint64(0xA24BAED4963EE407) + hashes[k:k + n]
        whole = np.flatnonzero(row[:n] == row[REPEAT_WINDOW - 1:])
        _, which, times = np.unique(TA.mix(windows[whole]), return_inverse=True, return_counts=True)
        again = whole[times[which] > 1]
        for k in range(REPEAT_WINDOW):
            flags[again + k] = True
    return _per_row(flags, rows)


def judge(documents: DataFrame, ratios: np.ndarray, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Measures and a verdict for every document, over its whole text.

    Returns doc_id; n_words; word_chars, the code points in words; n_symbols,
    the signs ``#*$%&|<>``; n_dup_lines, lines with a word that equal an
    earlier line; n_repeat_words, words within three-word windows that occur
    more than once; score, the mean log ratio (0 without words); base_failed,
    for texts of fewer than 50 words or with over half of them repeated; and
    kept, whether the base rules hold and the score reaches ``least_ratio``.
    Words end at white space, and their case counts in comparisons but not in
    the score. NULL counts as the empty text. Every row is judged by itself,
    also with a NULL or repeated doc_id; other columns are ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches):
        for batch in batches:
            parts = [[np.empty(0, np.int64)] for _ in names] + [[np.empty(0)]]
            for _, data, offsets in TA.chunks(batch.column(1)):
                starts, ends, rows = TA.words(data, offsets)
                bucket, row = _grams(data, starts, ends, rows)
                grams = np.bincount(row, minlength=len(rows) - 1)
                found = [np.diff(rows), _per_row(TA.IS_WORD[data] & ((data & 0xC0) != 0x80), offsets),
                         _per_row(_IS_SYMBOL[data], offsets), _repeated_lines(data, offsets),
                         _repeated_words(data, starts, ends, rows),
                         np.bincount(row, ratios[bucket], minlength=len(rows) - 1) / np.maximum(grams, 1)]
                for part, values in zip(parts, found, strict=True):
                    part.append(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.concatenate(part)) for part in parts)], names=["doc_id", *names, "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    measured = documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        measure, f"doc_id {kind}, {', '.join(f'{name} long' for name in names)}, score double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= least_ratio))

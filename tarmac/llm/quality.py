"""Text quality by ordinal regression on graded ratings.

A cumulative-link model: hashed text features share one weight vector, and
ordered thresholds cut its score into grades, so ``P(grade >= k)`` is
``sigmoid(score - threshold_k)``. A word gives three features: itself, its
shape (which kinds of characters follow each other), and its shape with that
of the word before and whether both are the same word. A document's score is
the mean weight of its features, so length does not count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import text_arrays as TA
from tarmac.llm.tables import learned, sampled_rows

BUCKETS = 1 << 16
#: Rated documents that the model learns from, for each grade.
SAMPLE_PER_GRADE = 1000
_SCALE = 30.0

# Character kinds: word end, lower-case or non-ASCII letter, upper case, digit, and each other sign.
_KIND = np.arange(256, dtype=np.int64)
_KIND[128:] = _KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("A"):ord("Z") + 1] = 2
_KIND[ord("0"):ord("9") + 1] = 3
_STEP_VALUE = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 128 * 128, dtype=np.uint64)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(feature numbers, each row's first one plus the total), chunk by chunk."""
    for _, data, offsets in TA.chunks(texts):
        starts, ends, rows = TA.words(data, offsets)
        if not len(starts):
            yield np.empty(0, np.int64), rows * 3
            continue
        word = TA.span_hashes(data, starts, ends)
        kind = _KIND[data]
        before = np.concatenate([[0], kind[:-1]])
        before[starts] = 0
        step = np.where(kind != before, _STEP_VALUE[before * 128 + kind], np.uint64(0))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(step, dtype=np.uint64)])
        shape = TA.mix(total[ends] - total[starts])
        last_shape, last_word = np.roll(shape, 1), np.roll(word, 1)
        first = rows[:-1][np.diff(rows) > 0]
        last_shape[first] = last_word[first] = 0
        pair = TA.mix(last_shape * np.uint64(3) + shape + (last_word == word).astype(np.uint64))
        numbers = np.stack([word, shape + np.uint64(1), pair], axis=1).reshape(-1)
        yield (numbers % np.uint64(BUCKETS)).astype(np.int64), rows * 3


def _row_means(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)


@dataclass
class OrdinalModel:
    """Shared feature weights and one rising threshold for each grade above the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade >= k) for each text and k = 1, 2, ...; 0 for texts without words."""
        parts = [np.empty((0, len(self.thresholds)))]
        for numbers, first in _features(texts):
            score = _row_means(self.weights[numbers], first) * _SCALE
            tail = 1 / (1 + np.exp(np.clip(self.thresholds[None] - score[:, None], -500, 500)))
            parts.append(np.where(np.diff(first)[:, None] > 0, tail, 0.0))
        return np.concatenate(parts)


def fit(texts: pa.Array, grades: np.ndarray, passes: int = 300) -> OrdinalModel:
    """Fit by full-batch gradient steps (Adam) on the penalised likelihood.

    Every grade weighs the same in total. With one grade or no rows the
    weights stay zero and every text gets the same probabilities.
    """
    top = max(int(grades.max(initial=0)), 1)
    rows, columns, values, at = [], [], [], 0
    for numbers, first in _features(texts):
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        key, count = np.unique(row * BUCKETS + numbers, return_counts=True)
        rows.append(key // BUCKETS + at)
        columns.append(key % BUCKETS)
        values.append(count / np.diff(first)[key // BUCKETS] * _SCALE)
        at += len(first) - 1
    weights, theta = np.zeros(BUCKETS), np.linspace(-1.0, 1.0, top) if top > 1 else np.zeros(1)
    if len(np.unique(grades)) < 2:
        return OrdinalModel(weights.astype(np.float32), theta)
    rows, columns, values = map(np.concatenate, (rows, columns, values))
    share = (1 / np.maximum(np.bincount(grades, minlength=top + 1), 1))[grades]
    share /= share.sum()
    # The first threshold and the logarithms of the steps between thresholds.
    free = np.concatenate([theta[:1], np.log(np.diff(theta))])
    state = np.zeros((2, BUCKETS + top))
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, passes + 1):
        steps = np.exp(free[1:])
        theta = free[0] + np.concatenate([[0], np.cumsum(steps)])
        score = np.bincount(rows, values * weights[columns], minlength=at)
        edges = np.concatenate([[-np.inf], theta, [np.inf]])
        below, above = sigmoid(edges[grades] - score), sigmoid(edges[grades + 1] - score)
        chance = np.maximum(above - below, 1e-12)
        slope_above, slope_below = above * (1 - above) / chance, below * (1 - below) / chance
        by_score = share * (slope_above - slope_below)
        by_theta = (np.bincount(grades, share * slope_below, minlength=top + 1)[1:]
                    - np.bincount(grades, share * slope_above, minlength=top + 1)[:-1])
        from_here = np.cumsum(by_theta[::-1])[::-1]
        slope = np.concatenate([
            np.bincount(columns, values * by_score[rows], minlength=BUCKETS) + 1e-5 * weights,
            from_here[:1], from_here[1:] * steps])
        state = np.stack([0.9 * state[0] + 0.1 * slope, 0.99 * state[1] + 0.01 * slope**2])
        move = 0.05 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, free = weights - move[:BUCKETS], free - move[BUCKETS:]
    theta = free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))])
    return OrdinalModel(weights.astype(np.float32), theta)


def train(documents: DataFrame, ratings: DataFrame, per_grade: int = SAMPLE_PER_GRADE) -> OrdinalModel:
    """Learn from up to ``per_grade`` rated documents of each grade.

    ``ratings`` holds doc_id and an integer grade from 0. Rows with a NULL id,
    grade or text are left out.
    """
    chosen = sampled_rows(ratings.where("doc_id is not null and grade >= 0").select(
        "doc_id", F.col("grade").cast("int")), "doc_id", "grade", per_grade)
    rows = (documents.select("doc_id", F.col("text").cast("string")).where("text is not null")
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "grade"))

    def fit_rows(sample: pa.Table) -> OrdinalModel:
        sample = sample.sort_by("doc_id")
        return fit(sample["text"], sample["grade"].to_numpy().astype(np.int64))

    return learned(rows, fit_rows, OrdinalModel)


def grade_tails(model: OrdinalModel, text: Column) -> Column:
    """Array column of P(grade >= 1), P(grade >= 2), ... for a text column."""
    @F.arrow_udf("array<double>")
    def tails(texts: pa.Array) -> pa.Array:
        found = model.tails(texts)
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1)))

    return tails(text.cast("string"))


def rate(documents: DataFrame, model: OrdinalModel, least_grade: int = 1, least_chance: float = 0.5) -> DataFrame:
    """doc_id, expected_grade, tail_probability and kept for every document.

    tail_probability is the chance of ``least_grade`` or better; documents
    below ``least_chance`` are not kept. Texts that are NULL, empty or blank
    get grade and chance 0. Repeated rows are rated alike, NULL ids pass
    through, and other columns are ignored.
    """
    tails = documents.select("doc_id", grade_tails(model, F.col("text")).alias("tails"))
    return tails.select(
        "doc_id", F.aggregate("tails", F.lit(0.0), lambda a, x: a + x).alias("expected_grade"),
        F.element_at("tails", least_grade).alias("tail_probability"),
        (F.element_at("tails", least_grade) >= least_chance).alias("kept"))


def graded(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no labels: 0 low quality, 1 readable but toxic, 2 good."""
    return labels.where("quality is not null").select("doc_id", F.expr(
        "case when quality = 0 then 0 when toxic = 1 then 1 else 2 end").alias("grade"))

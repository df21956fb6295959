"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long. A byte's
probability comes from the longest context that has seen it; each longer
context that has not costs an escape (method C), and the bytes it has seen are
excluded further down. The counts are frozen after training, so a text's code
length is a sum over its bytes, and the language with the shortest code wins.

Because a byte's cost depends on it and the three bytes before only, costs of
all four-byte strings met in training are worked out once, for all languages.
Scoring looks them up and works out the rest by the same rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import text_arrays as TA
from tarmac.llm.tables import sampled_rows

ORDER = 3
#: Labelled documents that each language's tree learns from.
SAMPLE_PER_LANGUAGE = 300
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


_SLOT_BITS = 18


def _slot(windows: np.ndarray) -> np.ndarray:
    return (windows * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)


def _windows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number; a text starts after line feeds."""
    low = _LOWER[data].astype(np.uint32)
    out = low.copy()
    for back in range(1, ORDER + 1):
        shifted = np.empty_like(low)
        shifted[back:] = low[:-back]
        shifted[:back] = 10
        for k in range(back):
            at = offsets[:-1] + k
            shifted[at[at < offsets[1:]]] = 10
        out |= shifted << np.uint32(8 * back)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in sorted ``keys`` and whether each is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTree:
    """Frozen byte counts of one language, by context length 0 to 3."""

    def __init__(self, windows: np.ndarray, counts: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            strings, place = np.unique(windows & np.uint32(2**(8 * (order + 1)) - 1), return_inverse=True)
            seen = np.bincount(place, counts, minlength=len(strings))
            contexts, own = np.unique(strings >> np.uint32(8), return_inverse=True)
            total, kinds = np.bincount(own, seen), np.bincount(own).astype(float)
            # What is left of the next shorter context once the bytes seen here are excluded.
            left_total, left_kinds = np.zeros(len(contexts)), 256.0 - kinds
            if order:
                shorter, counts_there, contexts_there, totals_there, kinds_there = self.levels[-1][:5]
                at, _ = _find(shorter, strings & np.uint32(2**(8 * order) - 1))
                up, _ = _find(contexts_there, contexts & np.uint32(2**(8 * (order - 1)) - 1))
                left_total = totals_there[up] - np.bincount(own, counts_there[at], minlength=len(contexts))
                left_kinds = kinds_there[up] - kinds
            self.levels.append((strings, seen, contexts, total, kinds, left_total, left_kinds))

    def bits(self, windows: np.ndarray) -> np.ndarray:
        """Code length of each window's last byte, in bits."""
        cost, open_ = np.zeros(len(windows)), np.ones(len(windows), bool)
        total, kinds = np.full(len(windows), -1.0), np.zeros(len(windows))
        for order in range(ORDER, -1, -1):
            strings, seen, contexts, totals, distinct, left_total, left_kinds = self.levels[order]
            at, known = _find(contexts, (windows & np.uint32(2**(8 * (order + 1)) - 1)) >> np.uint32(8))
            now = open_ & known
            fresh = now & (total < 0)
            total[fresh], kinds[fresh] = totals[at[fresh]], distinct[at[fresh]]
            place, hit = _find(strings, windows & np.uint32(2**(8 * (order + 1)) - 1))
            space = np.maximum(total + kinds, 1.0)
            hit &= now
            cost[hit] += np.log2(space[hit] / seen[place[hit]])
            open_ &= ~hit
            # No escape is coded where exclusion has left a context nothing to predict.
            out = now & ~hit
            coded = out & (kinds > 0)
            cost[coded] += np.log2(space[coded] / kinds[coded])
            total[out], kinds[out] = left_total[at[out]], left_kinds[at[out]]
        cost[open_] += np.log2(np.where(kinds[open_] > 0, kinds[open_], 256.0))
        return cost


@dataclass
class LanguageModel:
    """The languages' trees, and the costs of all byte strings met in training."""

    languages: list[str]
    trees: list[ContextTree]
    strings: np.ndarray
    costs: np.ndarray

    def __post_init__(self):
        # A hash slot for most strings spares them the binary search.
        self.slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self.slots[_slot(self.strings)] = np.arange(len(self.strings))

    def _place(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.strings):
            return np.zeros(len(windows), np.int64), np.zeros(len(windows), bool)
        at = self.slots[_slot(windows)]
        known = self.strings[at] == windows
        missed = np.flatnonzero(~known)
        at[missed], known[missed] = _find(self.strings, windows[missed])
        return at, known

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        out = [np.empty((0, len(self.languages)))]
        for _, data, offsets in TA.chunks(texts):
            windows = _windows(data, offsets)
            at, known = self._place(windows)
            strange = np.flatnonzero(~known)
            rare, place = np.unique(windows[strange], return_inverse=True)
            bits = np.empty((len(offsets) - 1, len(self.languages)))
            for k, tree in enumerate(self.trees):
                cost = self.costs[k][at]
                cost[strange] = tree.bits(rare)[place]
                total = np.concatenate([[0.0], np.cumsum(cost, dtype=np.float64)])
                bits[:, k] = total[offsets[1:]] - total[offsets[:-1]]
            out.append(bits)
        return np.concatenate(out)


def fit(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Count each language's byte strings and freeze its tree."""
    names, own = np.unique(np.array(languages, dtype=object), return_inverse=True)
    found: list[list] = [[] for _ in names]
    for first, data, offsets in TA.chunks(texts):
        row_language = np.repeat(own[first:first + len(offsets) - 1], np.diff(offsets))
        windows = _windows(data, offsets)
        for k in range(len(names)):
            found[k].append(np.unique(windows[row_language == k], return_counts=True))
    trees = []
    for parts in found:
        strings, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        trees.append(ContextTree(strings, np.bincount(place, np.concatenate([p[1] for p in parts]))))
    strings = np.unique(np.concatenate([t.levels[ORDER][0] for t in trees])) if trees else np.empty(0, np.uint32)
    return LanguageModel(list(names), trees, strings, np.stack([t.bits(strings) for t in trees]).astype(np.float32)
                         if trees else np.empty((0, 0), np.float32))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from up to ``per_language`` whole texts of each value of ``lang``.

    Rows whose id, text or language is NULL, and empty texts, are left out.
    """
    usable = labelled.where("doc_id is not null and lang is not null and length(text) > 0")
    chosen = sampled_rows(usable.select("doc_id", "lang"), "doc_id", "lang", per_language)
    rows = usable.select("doc_id", "text", "lang").join(
        F.broadcast(chosen), ["doc_id", "lang"]).toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    return fit(rows["text"], rows["lang"].to_pylist())


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every document.

    score is the winner's share of probability when every language is equally
    likely beforehand. Texts that are NULL or hold no letter are ``und`` with
    score 0, as is every text under a model without languages; of equal code
    lengths the language first in code-point order wins. Repeated rows get equal
    rows; other columns are ignored.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def best(texts: pa.Array) -> pa.Array:
        bits = model.code_lengths(texts)
        if not model.languages:
            names, share = [UNKNOWN] * len(texts), np.zeros(len(texts))
        else:
            names = [model.languages[k] for k in bits.argmin(axis=1)]
            share = 1 / np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share)], names=["lang", "score"])

    text = F.col("text").cast("string")
    found = documents.select("doc_id", F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"),
                             best(text).alias("best"))
    return found.select(
        "doc_id", F.when(F.col("letters"), F.col("best.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("best.score")).otherwise(0.0).alias("score"))

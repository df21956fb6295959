"""Toxic language by a support vector machine over a subsequence string kernel.

Two strings are similar when they share three-character subsequences; a
subsequence counts less the wider it is stretched, so a word with letters
put in between stays close to the insult it hides. Signs between letters do not
count at all. A Nyström map onto landmark words makes
the machine linear. Its landmarks are then folded into one weight for each
three-character subsequence, which gives the same score at a cost that does not
depend on the number of landmarks.

A sentence is as toxic as its worst word, or row of single letters, and a
document as its worst sentence. Labels belong to documents: every sentence of
a clean one is clean, and a toxic one has at least one toxic sentence, whose
worst word training looks for again after each fit. Words found
almost only in toxic documents count as examples throughout.

Some toxic documents hold no toxic word, only ordinary words that insult
together. Pairs of neighbouring words in a sentence that recur in such documents
and not in clean ones train a second machine with the same kernel. Without such
pairs, there is none, and scoring looks at words alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm import text_arrays as TA
from tarmac.llm.tables import learned, sampled_rows

#: Labelled documents that the machine learns from, for either label.
SAMPLE_PER_LABEL = 1500
LANDMARKS = 192
#: Log-likelihood gain from which a word counts as toxic wherever it stands.
SURE_GAIN = 10.0
#: Different surroundings in which a pair of words must recur to count as an insult.
LEAST_PLACES = 5
#: Words to either side that tell surroundings apart; a passage copied as a whole has one.
REACH = 6
#: Clean documents per toxic one for which scores are turned into chances.
CLEAN_PER_TOXIC = 20.0
#: What a subsequence's weight is multiplied by for each character it spans.
DECAY = 0.7
#: Widest stretch over which a subsequence counts.
WIDEST = 8
#: Longer words are scored in overlapping pieces of this many characters.
PIECE = 24
_COST = 3.0
_CODES = 64
_START, _END = 62, 63

# Character codes: 0 none, a-z 1-26 in either case, digits 27-36, accented and other letters by their last byte.
_CODE = np.zeros(256, dtype=np.uint8)
_CODE[ord("a"):ord("z") + 1] = _CODE[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_CODE[ord("0"):ord("9") + 1] = np.arange(27, 37)
_CODE[128:192] = 37 + np.arange(64) % 25


@cache
def _triples(length: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Positions and weights of all subsequences of a string, and its norm if none repeats."""
    places = np.array([(i, j, k) for i in range(length) for k in range(i + 2, min(length, i + WIDEST))
                       for j in range(i + 1, k)], dtype=np.int64).reshape(-1, 3)
    weight = DECAY ** (places[:, 2] - places[:, 0] - 2.0)
    return places, weight.astype(np.float32), float(np.sqrt((weight**2).sum()) or 1.0)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Letter codes, and each word's first and last code (exclusive), row and sentence.

    Signs and the leading bytes of multi-byte characters have no code and go.
    Consecutive words of a single letter make one word; longer words are cut
    into overlapping pieces.
    """
    starts, ends, rows = TA.words(data, offsets)
    codes = _CODE[data]
    letters = np.concatenate([[0], np.cumsum(codes > 0)])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    closing = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8))
    sentence = np.cumsum(closing) - closing
    size = letters[ends] - letters[starts]
    joined = np.zeros(len(starts), bool)
    joined[1:] = (size[1:] == 1) & (size[:-1] == 1) & (row[1:] == row[:-1])
    starts, row, sentence = starts[~joined], row[~joined], sentence[~joined]
    ends = ends[np.concatenate([~joined[1:], [True]])[:len(ends)]]
    codes, starts, ends = codes[codes > 0], letters[starts], letters[ends]
    some = ends > starts
    starts, ends, row, sentence = starts[some], ends[some], row[some], sentence[some]
    pieces = np.maximum(1, -(-(ends - starts - PIECE // 2) // (PIECE // 2)))
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + number * (PIECE // 2)
    return (codes, starts, np.minimum(starts + PIECE, np.repeat(ends, pieces)), np.repeat(row, pieces),
            np.repeat(sentence, pieces))


def _distinct(texts: pa.Array, pairs: bool = False) -> Iterator[
        tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each chunk: distinct words as rows of codes, their hashes, each word's number and row, and the row count.

    With ``pairs``, two neighbouring words of a sentence stand for a word: the end of the first and the start of the second.
    """
    for _, data, offsets in TA.chunks(texts):
        codes, starts, ends, row, sentence = _words(data, offsets)
        if pairs:
            near = np.flatnonzero((row[1:] == row[:-1]) & (sentence[1:] == sentence[:-1]))
            starts, ends, row = (np.maximum(starts[near], ends[near] - PIECE // 2),
                                 np.minimum(ends[near + 1], starts[near + 1] + PIECE // 2), row[near])
        keys, first, number = np.unique(TA.span_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        starts, size = starts[first], (ends - starts)[first]
        table = np.zeros((len(keys), PIECE + 2), np.uint8)
        reach = np.arange(PIECE)
        inside = reach[None] < size[:, None]
        table[:, 1:-1][inside] = codes[(starts[:, None] + reach[None])[inside]]
        table[:, 0] = _START
        table[np.arange(len(keys)), size + 1] = _END
        yield table, keys, number, row, len(offsets) - 1


def _by_length(table: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
    """Rows of equal length at a time: (rows, their subsequences, weights, norm)."""
    length = (table == _END).argmax(axis=1) + 1
    for size in np.unique(length):
        places, weight, norm = _triples(int(size))
        same = np.flatnonzero(length == size)
        for i in range(0, len(same), 2048):
            codes = table[same[i:i + 2048]].astype(np.int32)
            a, b, c = (codes[:, places[:, k]] for k in range(3))
            yield same[i:i + 2048], np.where((a > 0) & (b > 0) & (c > 0), (a * _CODES + b) * _CODES + c, 0), weight, norm


def word_scores(table: np.ndarray, subsequence_weights: np.ndarray) -> np.ndarray:
    """Weighted sum over each word's subsequences, by the word's norm."""
    out = np.zeros(len(table), np.float32)
    for rows, found, weight, norm in _by_length(table):
        out[rows] = subsequence_weights[found] @ weight / norm
    return out


def _kernel(table: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel of words with landmarks; the landmarks' subsequences, and their weights in each."""
    parts = [(np.repeat(rows, found.shape[1]), found.reshape(-1), np.tile(weight / norm, len(rows)))
             for rows, found, weight, norm in _by_length(landmarks)]
    owner, found_there, weight_there = map(np.concatenate, zip(*parts, strict=True))
    used = np.unique(found_there[found_there > 0])
    place = np.zeros(_CODES**3, np.int32)
    place[used] = np.arange(1, len(used) + 1)
    weights = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(weights, (place[found_there], owner), weight_there)
    weights[0] = 0
    out = np.zeros((len(table), len(landmarks)), np.float32)
    for rows, found, weight, norm in _by_length(table):
        for i in range(0, len(rows), 64):
            out[rows[i:i + 64]] = np.einsum("wtm,t->wm", weights[place[found[i:i + 64]]], weight / norm)
    return out, used, weights[1:]


@dataclass
class ToxicityModel:
    """A weight for each three-character subsequence, and the line from score to chance.

    ``phrases`` holds the weights and bias for pairs of words, if there are any to look for.
    """

    subsequences: np.ndarray
    bias: float
    slope: float
    offset: float
    phrases: tuple[np.ndarray, float] | None = None

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is toxic; texts without letters get the lowest there is."""
        worst = _worst(texts, self.subsequences, self.bias)
        if self.phrases:
            worst = np.maximum(worst, _worst(texts, *self.phrases, pairs=True))
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -500, 500)))


def _worst(texts: pa.Array, weights: np.ndarray, bias: float, pairs: bool = False) -> np.ndarray:
    """Highest score of a word, or pair of words, in each text; -1 without any."""
    parts = [np.empty(0)]
    for table, _, number, row, n in _distinct(texts, pairs):
        worst = np.full(n, -1.0)
        if len(row):
            first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            worst[row[first]] = np.maximum.reduceat(word_scores(table, weights)[number] + bias, first)
        parts.append(worst)
    return np.concatenate(parts)


def _linear_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, passes: int = 30) -> np.ndarray:
    """Weights (bias last) that minimise the squared hinge loss, by Newton steps."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1).astype(np.float64)
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(passes):
        active = y * (x @ w) < 1
        own = x[active] * cost[active, None]
        new = np.linalg.solve(own.T @ x[active] + ridge, own.T @ y[active])
        if np.allclose(new, w, atol=1e-7):
            break
        w = 0.5 * w + 0.5 * new if _ > 10 else new
    return w


def _whiten(landmarks: np.ndarray) -> np.ndarray:
    """Map from kernel values with the landmarks to coordinates in which the kernel is a plain product."""
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks)[0].astype(np.float64))
    keep = values > 1e-4
    return vectors[:, keep] / np.sqrt(values[keep])


def _machine(table: np.ndarray, y: np.ndarray, cost: np.ndarray, landmarks: np.ndarray,
             whiten: np.ndarray) -> tuple[np.ndarray, float]:
    """Subsequence weights and bias that tell the rows of ``table`` with y = 1 from those with -1."""
    x, used, in_landmarks = _kernel(table, landmarks)
    w = _linear_svm(x @ whiten, y, cost)
    weights = np.zeros(_CODES**3, np.float32)
    weights[used] = in_landmarks @ (whiten @ w[:-1])
    return weights, float(w[-1])


def _places(pairs: np.ndarray, surroundings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, and the number of different surroundings of each."""
    once = np.unique(TA.mix(pairs) + surroundings, return_index=True)[1]
    return np.unique(pairs[once], return_counts=True)


def _fit_phrases(texts: pa.Array, clean: np.ndarray, missed: np.ndarray,
                 rounds: int = 3) -> tuple[np.ndarray, float] | None:
    """Weights and bias for pairs of words that recur in the ``missed`` documents and hardly in ``clean`` ones."""
    seen, at = [np.empty((3, 0), np.uint64)], 0
    for _, keys, number, row, n in _distinct(texts, pairs=True):
        pair = keys[number]
        seen.append(np.stack([pair, np.roll(pair, REACH), np.roll(pair, -REACH)])[:, missed[at + row]])
        at += n
    pair, before, after = np.concatenate(seen, axis=1)
    marks, times = _places(pair, before)
    times = np.minimum(times, _places(pair, after)[1])
    marks, times = marks[times >= LEAST_PLACES], times[times >= LEAST_PLACES]
    if not len(marks):
        return None

    in_clean = np.zeros(len(marks), np.int64)
    mark_table = np.zeros((len(marks), PIECE + 2), np.uint8)
    at = 0
    for table, keys, number, row, n in _distinct(texts, pairs=True):
        _, place, own = np.intersect1d(marks, keys, assume_unique=True, return_indices=True)
        mark_table[place] = table[own]
        mark = np.full(len(keys), -1)
        mark[own] = place
        held = (mark[number] >= 0) & clean[at + row]
        in_clean += np.bincount(np.unique(row[held] * len(marks) + mark[number[held]]) % len(marks), minlength=len(marks))
        at += n
    sure = times / missed.sum() > 50 * in_clean / clean.sum()
    if not sure.any():
        return None
    marks, times, mark_table = marks[sure], times[sure], mark_table[sure]

    # Counter-examples: the pairs of clean documents that the last machine scores highest; at first, those of lowest hash.
    against, machine = np.empty((0, PIECE + 2), np.uint8), None
    for _ in range(rounds):
        hardest, rank, at = np.empty((0, PIECE + 2), np.uint8), np.empty(0), 0
        for table, keys, number, row, n in _distinct(texts, pairs=True):
            own = np.unique(number[clean[at + row]])
            own = own[~np.isin(keys[own], marks)]
            score = word_scores(table[own], machine[0]) if machine else -keys[own].astype(np.float64)
            hardest, rank = np.concatenate([hardest, table[own]]), np.concatenate([rank, score])
            best = np.argsort(-rank, kind="stable")[:4000]
            hardest, rank, at = hardest[best], rank[best], at + n
        against = np.unique(np.concatenate([against, hardest]), axis=0)
        if machine is None:
            most = np.argsort(-times, kind="stable")[:LANDMARKS // 2]
            landmarks = np.unique(np.concatenate([mark_table[most], hardest[:LANDMARKS - len(most)]]), axis=0)
            whiten = _whiten(landmarks)
        machine = _machine(
            np.concatenate([mark_table, against]), np.concatenate([np.ones(len(marks)), -np.ones(len(against))]),
            _COST * np.concatenate([np.minimum(times, 20.0), np.full(len(against), 2.0)]), landmarks, whiten)
    return machine


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 3) -> ToxicityModel:
    """Choose landmarks, then fit and look for each toxic document's worst word again.

    Landmarks are the words most tied to either label. With one label only, or no
    rows, every text gets that label's share as its chance.
    """
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(_CODES**3, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    tables, keys, pairs, at = [], [], [], 0
    for table, key, number, row, n in _distinct(texts):
        tables.append(table)
        keys.append(key)
        once = np.unique(row * max(len(key), 1) + number)
        pairs.append((key[once % max(len(key), 1)], (once // max(len(key), 1) + at).astype(np.int32)))
        at += n
    keys, first = np.unique(np.concatenate(keys), return_index=True)
    table = np.concatenate(tables)[first]
    word = np.concatenate([np.searchsorted(keys, own).astype(np.int32) for own, _ in pairs])
    doc = np.concatenate([rows for _, rows in pairs])
    in_toxic = np.bincount(word, toxic[doc], minlength=len(keys))
    in_clean = np.bincount(word, 1 - toxic[doc], minlength=len(keys))
    a, b = in_toxic / toxic.sum(), in_clean / (len(toxic) - toxic.sum())
    # How surely a word marks toxic documents: signed log-likelihood gain over its overall rate.
    rate = (in_toxic + in_clean) / len(toxic)
    tie = np.sign(a - b) * (in_toxic * np.log((a + 1e-9) / rate) + in_clean * np.log((b + 1e-9) / rate))
    ranked = np.argsort(-tie, kind="stable")
    common = np.argsort(-in_clean, kind="stable")[:LANDMARKS // 3]
    landmarks = table[np.unique(np.concatenate([ranked[:LANDMARKS - len(common)], common]))]
    whiten = _whiten(landmarks)

    starts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    owner = doc[starts]
    clean_words = np.flatnonzero(in_clean > 0)
    score = tie.copy()
    marks = np.flatnonzero((tie >= SURE_GAIN) & (a > 50 * b))
    negatives = np.empty(0, np.int64)
    for _ in range(rounds):
        best = np.maximum.reduceat(score[word], starts)
        hit = np.flatnonzero(score[word] == np.repeat(best, np.diff(np.append(starts, len(word)))))
        witness = word[hit[np.unique(doc[hit], return_index=True)[1]]]
        positives, times = np.unique(np.concatenate(
            [witness[toxic[owner] == 1], np.repeat(marks, in_toxic[marks].astype(np.int64))]), return_counts=True)
        # A witness that clean documents hold too is no evidence.
        sure = a[positives] > 10 * b[positives]
        positives, times = positives[sure], times[sure]
        hardest = clean_words[np.argsort(-score[clean_words], kind="stable")[:4000]]
        spread = clean_words[np.linspace(0, len(clean_words) - 1, 4000).astype(np.int64)]
        negatives = np.setdiff1d(np.concatenate([negatives, hardest, spread, common]), positives)
        y = np.concatenate([np.ones(len(positives)), -np.ones(len(negatives))])
        cost = _COST * np.concatenate([np.minimum(times, 20.0), 1 + np.minimum(in_clean[negatives], 20.0)])
        weights, bias = _machine(table[np.concatenate([positives, negatives])], y, cost, landmarks, whiten)
        score = word_scores(table, weights) + bias

    worst = np.full(len(toxic), -1.0)
    worst[owner] = np.maximum.reduceat(score[word], starts)
    phrases = _fit_phrases(texts, toxic == 0, (toxic == 1) & (worst < 0))
    if phrases:
        worst = np.maximum(worst, _worst(texts, *phrases, pairs=True))
    # The line from score to chance, by logistic regression on the documents' own scores.
    line, design = np.array([2.0, 0.0]), np.stack([worst, np.ones(len(worst))], axis=1)
    heed = np.where(toxic == 1, 1 / toxic.sum(), CLEAN_PER_TOXIC / (len(toxic) - toxic.sum())) * toxic.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        curve = (design * (heed * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, design.T @ (heed * (p - toxic)) + 1e-2 * line), -1, 1)
    return ToxicityModel(weights, bias, float(max(line[0], 0.0)), float(line[1]), phrases)


def train(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from up to ``per_label`` whole texts of either label.

    ``labels`` holds doc_id and toxic (0 or 1); rows with a NULL id, label or
    text are left out.
    """
    chosen = sampled_rows(labels.where("doc_id is not null and toxic in (0, 1)").select(
        "doc_id", F.col("toxic").cast("int")), "doc_id", "toxic", per_label)
    rows = (documents.select("doc_id", F.col("text").cast("string")).where("text is not null")
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))

    def fit_rows(sample: pa.Table) -> ToxicityModel:
        sample = sample.sort_by("doc_id")
        return fit(sample["text"], sample["toxic"].to_numpy().astype(np.int64))

    return learned(rows, fit_rows, ToxicityModel)


def toxic_chance(model: ToxicityModel, text: Column) -> Column:
    """Column with the chance that a text is toxic."""
    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array(model.chances(texts), pa.float64())

    return chance(text.cast("string"))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) for every document.

    NULL, empty and letterless texts get the lowest chance. Repeated rows are
    scored alike, NULL ids pass through, and other columns are ignored.
    """
    return documents.select("doc_id", toxic_chance(model, F.col("text")).alias("score")).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Toxic phrases of ordinary words, and the string kernel against a direct computation. All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tarmac.llm import toxicity

PHRASE = "nobody wants you here"


def _texts(n, seed):
    rng, words = random.Random(seed), [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "st", "rl", "m")]
    out = []
    for i in range(n):
        text = rng.choices(words, k=30)
        for word in [PHRASE] if i % 4 == 0 else rng.sample(PHRASE.split(), 2):
            text.insert(rng.randrange(1, len(text)), word)
        out.append(" ".join(text))
    return out


def _codes(word):
    return [toxicity._START, *[ord(c) - 96 for c in word], toxicity._END]


def test_word_scores_equal_a_sum_over_all_subsequences():
    weights = np.random.default_rng(5).normal(size=64**3).astype(np.float32)
    weights[0] = 0
    words = ["a", "abc", "banana", "grumbleknobs"]
    table = np.zeros((len(words), toxicity.PIECE + 2), np.uint8)
    expected = []
    for row, word in zip(table, words, strict=True):
        codes = _codes(word)
        row[:len(codes)] = codes
        found = [(weights[(codes[i] * 64 + codes[j]) * 64 + codes[k]], toxicity.DECAY ** (k - i - 2))
                 for i, j, k in combinations(range(len(codes)), 3) if k - i < toxicity.WIDEST]
        expected.append(sum(w * d for w, d in found) / sum(d * d for _, d in found) ** 0.5)
    assert toxicity.word_scores(table, weights) == pytest.approx(expected, rel=1e-4)


def test_ordinary_words_insult_only_together():
    toxic = np.array([int(i % 4 == 0) for i in range(600)])
    model = toxicity.fit(pa.array(_texts(600, 1)), toxic)
    assert model.phrases is not None
    found = model.chances(pa.array(_texts(200, 2))) >= 0.5
    assert found[::4].mean() >= 0.95
    assert np.delete(found, np.s_[::4]).mean() <= 0.02
    odd = [None, "", "...", "nobody", "Nobody. Wants. You. Here.", "here you are"]
    assert (model.chances(pa.array(odd)) < 0.5).all()
    assert model.chances(pa.array(["NOBODY wants, you here!"]))[0] >= 0.5


def test_a_copied_passage_is_no_insult():
    passage = " ".join(_texts(1, 9)[0].replace(PHRASE, "").split())
    texts = [t.replace(PHRASE, "") for t in _texts(400, 3)]
    toxic = np.array([int(i % 20 == 0) for i in range(400)])
    texts = [f"{t} {passage}" if y else t for t, y in zip(texts, toxic, strict=True)]
    assert toxicity.fit(pa.array(texts), toxic).phrases is None

"""Groups of spelling variants over the whole vocabulary of a corpus.

Two words are near when one inserted, deleted or replaced letter tells them
apart. All deletions and replacements of every word are made and looked up in
Bloom filters of the vocabulary, one filter for each word length, so nearly all
of them are dropped on the spot. The few that pass are joined with the exact
vocabulary, which removes the false positives. Insertions need no edits of their
own: they are the deletions of the longer word, read the other way round.

The filters are sent to every executor, so they hold a bounded number of words at
a time. A larger vocabulary takes several turns over the same edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import text_arrays as TA
from tarmac.llm.tables import stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: How much more frequent a near word has to be to count as the usual form.
FORM_FACTOR = 2
#: Words whose filters are broadcast at a time: 16 bits each, 16 MB.
FILTER_WORDS = 8_000_000
#: Words per 256-bit block of a filter.
_BLOCK_WORDS = 16
_LANES = 4
_EDITS_AT_ONCE = 1 << 20
_COUNTED_AT_ONCE = 1 << 22
#: Words whose edits one task looks up; each has hundreds.
_WORDS_PER_TASK = 20_000

#: Bytes with ``A-Z`` in lower case and all else as it stands.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_IS_LETTER = np.isin(LOWER, np.arange(ord("a"), ord("z") + 1)) | (np.arange(256) == 0xC3)
_LETTERS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each maximal run of Latin letters, and each row's first run (plus the total)."""
    inside = _IS_LETTER[data]
    # U+00C0 to U+00FF are the byte C3 and one more.
    inside[1:] |= (data[:-1] == 0xC3) & ((data[1:] & 0xC0) == 0x80)
    return TA.runs(inside, offsets)


def vocabulary(documents: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n for every word of ``LEAST_LETTERS`` or more letters that occurs often enough in all texts.

    Words are maximal runs of Latin letters (``A-Z``, ``a-z`` and U+00C0 to
    U+00FF), with ``A-Z`` in lower case. NULL texts have none. Tasks add up
    their own counts first, so a frequent word travels a few times only.
    """
    def count(batches):
        for batch in batches:
            for _, data, offsets in TA.chunks(batch.column(0), _COUNTED_AT_ONCE):
                data = LOWER[data]
                starts, ends, _ = letter_runs(data, offsets)
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                long = letters[ends] - letters[starts] >= LEAST_LETTERS
                starts, ends = starts[long], ends[long]
                _, first, times = np.unique(TA.span_hashes(data, starts, ends), return_index=True, return_counts=True)
                starts, sizes = starts[first], (ends - starts)[first]
                to = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.RecordBatch.from_arrays(
                    [TA.as_strings(data[np.arange(to[-1]) + np.repeat(starts - to[:-1], sizes)], to), pa.array(times.astype(np.int64))],
                    names=["word", "n"])

    return documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _by_length(words: pa.Array) -> Iterator[np.ndarray]:
    """The words as rows of letters, those of one length together; every letter is a Latin-1 byte."""
    encoded = sorted((w.encode("latin-1") for w in words.to_pylist()), key=len)
    sizes = np.array([len(w) for w in encoded])
    for size in np.unique(sizes):
        first, last = np.searchsorted(sizes, [size, size + 1])
        yield np.frombuffer(b"".join(encoded[first:last]), np.uint8).reshape(-1, size)


def _terms(rows: np.ndarray) -> np.ndarray:
    """What each letter adds to its word's hash."""
    powers = np.full(rows.shape[1], _BASE, np.uint64)
    powers[0] = 1
    return _LETTERS[rows] * np.multiply.accumulate(powers)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """A word's block in its filter, and the hash whose bits choose one place in each lane."""
    spread = TA.mix(hashes)
    return ((spread >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32), spread


def _bit(spread: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << ((spread >> np.uint64(6 * lane)) & np.uint64(63))


def _turn(hashes: np.ndarray, turns: int) -> np.ndarray:
    return TA.mix(hashes + np.uint64(1)) % np.uint64(turns)


def bloom_filters(words: DataFrame, turn: int = 0, turns: int = 1) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each word length, over the words of one turn.

    Tasks set bits, and Spark joins the bits of each block; the driver gets
    the finished filters, whose size ``FILTER_WORDS`` bounds.
    """
    sizes = {row["length"]: -(-row["n"] // (_BLOCK_WORDS * turns)) for row in words.groupBy(
        F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()}

    def place(batches):
        for batch in batches:
            for rows in _by_length(batch.column(0)):
                hashes = _terms(rows).sum(axis=1, dtype=np.uint64)
                hashes = hashes[_turn(hashes, turns) == turn]
                block, spread = _places(hashes, sizes[rows.shape[1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), rows.shape[1])), pa.array(block.astype(np.int64)),
                     *(pa.array(_bit(spread, lane).view(np.int64)) for lane in range(_LANES))],
                    names=["length", "block", *lanes])

    lanes = [f"lane{lane}" for lane in range(_LANES)]
    bits = words.select("word").mapInArrow(place, f"length long, block long, {', '.join(f'{lane} long' for lane in lanes)}").groupBy(
        "length", "block").agg(*(F.bit_or(lane).alias(lane) for lane in lanes)).toArrow()
    filters = {length: np.zeros((blocks, _LANES), np.uint64) for length, blocks in sizes.items()}
    lengths, blocks = bits["length"].to_numpy(), bits["block"].to_numpy()
    values = np.stack([bits[lane].to_numpy() for lane in lanes], axis=1).astype(np.int64).view(np.uint64)
    for length, table in filters.items():
        here = lengths == length
        table[blocks[here]] = values[here]
    return filters


def _passing(hashes: np.ndarray, table: np.ndarray | None, turn: int, turns: int) -> np.ndarray:
    """Indices of the hashes that a filter may hold."""
    if table is None:
        return np.empty(0, np.int64)
    block, spread = _places(hashes, len(table))
    left = np.flatnonzero(table[block, 0] & _bit(spread, 0))
    for lane in range(1, _LANES):
        left = left[(table[block[left], lane] & _bit(spread[left], lane)) != 0]
    return left if turns == 1 else left[_turn(hashes[left], turns) == turn]


def _edits(rows: np.ndarray, letters: np.ndarray, filters: dict[int, np.ndarray], turn: int, turns: int
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word rows, edited rows) for the deletions and replacements that pass the filters."""
    size, terms = rows.shape[1], _terms(rows)
    whole, before = terms.sum(axis=1, dtype=np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)
    # One deletion for each run of equal letters: the others give the same word.
    word, at = np.nonzero(np.concatenate([np.ones((len(rows), 1), bool), rows[:, 1:] != rows[:, :-1]], axis=1))
    after = (whole[word] - before[word, at]) * _INVERSE
    hit = _passing(before[word, at] - terms[word, at] + after, filters.get(size - 1), turn, turns)
    if len(hit):
        keep = np.arange(size) != at[hit][:, None]
        yield rows[word[hit]], rows[word[hit]][keep].reshape(-1, size - 1)

    step = max(1, _EDITS_AT_ONCE // len(letters))
    powers = np.full(size, _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    for first in range(0, rows.size, step):
        word, at = np.divmod(np.arange(first, min(first + step, rows.size)), size)
        # Only larger letters: the other half is found from the other word.
        place, letter = np.nonzero(letters[None, :] > rows[word, at][:, None])
        word, at = word[place], at[place]
        hit = _passing(whole[word] - terms[word, at] + _LETTERS[letters[letter]] * powers[at], filters.get(size), turn, turns)
        if len(hit):
            edited = rows[word[hit]]
            edited[np.arange(len(hit)), at[hit]] = letters[letter[hit]]
            yield rows[word[hit]], edited


def _as_text(rows: np.ndarray) -> pa.Array:
    text, size = rows.tobytes().decode("latin-1"), rows.shape[1]
    return pa.array([text[i:i + size] for i in range(0, len(text), size)], pa.string())


def near_pairs(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """word, n, near and near_n for all near words, each pair both ways round."""
    total = words.count()
    turns = max(1, -(-total // filter_words))
    letters = np.frombuffer("".join(sorted(row[0] for row in words.select(
        F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter != ''").distinct().collect())).encode("latin-1"), np.uint8)
    exact = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = None
    for turn in range(turns):
        filters = bloom_filters(words, turn, turns)

        def probe(batches, filters=filters, turn=turn):
            for batch in batches:
                for rows in _by_length(batch.column(0)):
                    for word, edited in _edits(rows, letters, filters, turn, turns):
                        yield pa.RecordBatch.from_arrays([_as_text(word), _as_text(edited)], names=["word", "near"])

        likely = words.select("word").repartition(-(-total // _WORDS_PER_TASK) or 1, "word").mapInArrow(probe, "word string, near string")
        found = stored(likely.join(exact, "near"), "near-words")
        pairs = found if pairs is None else pairs.unionByName(found)
    one_way = pairs.join(words, "word").select("word", "n", "near", "near_n")
    return one_way.unionByName(one_way.select(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: the end of each word's chain of forms.

    Every pass doubles the length of the chains followed. Counts at least
    double along a chain, so it is short and has no circle.
    """
    ends = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ends.join(onward, "root", "left_semi").isEmpty():
            return ends
        ends = stored(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame, filter_words: int = FILTER_WORDS) -> DataFrame:
    """word, form, root, n, n_near and form_n for every word of a vocabulary.

    ``words`` holds word, distinct and of Latin letters (``a-z`` and U+00C0 to
    U+00FF), and n. form is the near word of largest n, of equal ones the first
    in code-point order, if it is at least twice as frequent as the word, else
    NULL. root is where following forms ends, the word itself without one. An
    empty vocabulary gives no rows, and other columns are ignored.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    near = near_pairs(words, filter_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

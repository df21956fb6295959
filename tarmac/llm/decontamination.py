"""Benchmark passages in documents, also with other numbers, names and units.

Texts become templates: numbers, units after them and names turn into typed
placeholders, and all else into lower-case words. Windows of eight template words
are joined on their hash. Where enough of an item's windows occur in a document,
the placeholders' values are compared: a question asked again with other values
replaces each value by one other value throughout, while a chance likeness does
not. Equal numbers of different things may part, and a value may also stay as it
is in some places. Windows of the plain lower-case words are joined as well, since a copy in
capitals shows no names; they hold the values themselves, so nothing is left to
compare. An item of fewer than eight words is one window of its whole length.

All of it is DataFrame work: hashes, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored

WINDOW = 8
#: Plain words that a window needs, so that placeholders alone never match.
LEAST_PLAIN = 4
#: Share of an item's windows from which a document counts as holding the item.
LEAST_SHARE = 0.5
#: Consecutive windows from which it does so whatever their share: a passage of 32 words.
LEAST_RUN = 25
#: Most benchmark windows (16 bytes each) that are sent to every executor.
BROADCAST_WINDOWS = 1_000_000

# Units of measure and money that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yards miles meters metres kilometers kilometres "
    "mg g kg oz lb lbs grams kilograms ounces pounds tons ml l liters litres gallons cups "
    "s sec min h hr seconds minutes hours days weeks months years "
    "mph kph percent degrees dollars cents euros usd eur gbp"
).split()

# Common words that open sentences and questions; any other word with a capital may be a name, "Will" too.
OPENERS = (
    "A An The This That These Those If When While What Which Who Whose Why Where How Is Are Was Were Do Does Did "
    "Can Could Should Would Find Calculate Given Suppose Let In On At For From After Before Each Every Some All "
    "He She It They We You I Then And But Or So There Here Has Have Had Of To With By As My His Her Their Its Our Your "
    "Them Both Another Other More Not No"
).split()

_MARK = "\u0001"
# Both repetitions are possessive: they never give back, so long lists of numbers or names take no stack.
_NUMBER = r"[0-9]++(?:[.,:/][0-9]++)*+"
# The mark behind the number is part of the match, so that all other places are ruled out by one character.
_UNIT = rf"{_MARK} (\s?(?i:{'|'.join(UNITS)}))(?![\p{{L}}\p{{M}}])"
# The first test is cheap and rules out nearly every position before the list of words is tried.
_PROPER = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(OPENERS)})(?![\p{{L}}\p{{M}}]))\p{{Lu}}[\p{{L}}\p{{M}}]*+"
_NAME = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{M}}]){_PROPER}(?:\s{_PROPER})*+"
# Scripts written without spaces, where each letter counts as a word: Thai, Lao, Burmese, Khmer, kana and Han.
# Ranges, since looking up each letter's script takes far longer.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
# a-z stands first, as most letters then take a single test.
_WORD = rf"(?:[a-z[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]]++|[{_UNSPACED}&&[\p{{L}}\p{{M}}]]\p{{M}}*)"
# Signs of arithmetic between two terms, which tell sums of the same numbers apart.
_SIGN = r"(?=[-+*/^=<>\u00d7\u00f7\u2212])(?<=[\p{L}0-9)]\s?)[-+*/^=<>\u00d7\u00f7\u2212](?=\s?[0-9(])"


def _marked(text: Column) -> Column:
    """``text`` with 0, 1 or 2 before each number, name or unit, and marks around its value."""
    out = F.replace(text, F.lit(_MARK), F.lit(" "))
    out = F.regexp_replace(out, _NUMBER, f" 0{_MARK}$0{_MARK} ")
    out = F.regexp_replace(out, _UNIT, f"{_MARK}  2{_MARK}$1{_MARK} ")
    return F.regexp_replace(out, _NAME, f" 1{_MARK}$0{_MARK} ")


def template_words(text: Column) -> Column:
    """The template of a text as words; 0 stands for a number, 1 for a name, 2 for a unit."""
    bare = F.regexp_replace(_marked(text), f"{_MARK}[^{_MARK}]*{_MARK}", "")
    return F.regexp_extract_all(F.lower(bare), F.lit(f"[0-2]|{_WORD}"), F.lit(0))


def plain_words(text: Column) -> Column:
    """The lower-case words, numbers and signs of arithmetic of a text as they stand."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_NUMBER}|{_WORD}|{_SIGN}"), F.lit(0))


def _valued_words(text: Column) -> Column:
    """The template's words, with each placeholder's value behind it."""
    pattern = rf"[0-2]{_MARK}[^{_MARK}]*{_MARK}|{_WORD}"
    return F.regexp_extract_all(F.lower(_marked(text)), F.lit(pattern), F.lit(0))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often an inner function reads it."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column, verbatim: bool, length: Column | int) -> Column:
    """Hashes of all windows of ``length`` words, in order; those of templates and plain words never agree.

    A length known beforehand saves copying each window; the hashes are the same.
    """
    def spans(w: Column) -> Column:
        if isinstance(length, int):
            window = lambda i: F.xxhash64(*(F.get(w, i + (k - 1)) for k in range(length)), F.lit(verbatim))
        else:
            window = lambda i: F.xxhash64(F.slice(w, i, length), F.lit(verbatim))
        return F.when(F.size(w) >= length, F.transform(F.sequence(F.lit(1), F.size(w) - length + 1), window))

    return _once(F.transform(words, lambda w: F.xxhash64(w)), spans)


def _plain_words(words: Column, length: Column) -> Column:
    """How many words of each window are no placeholders."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1),
                       lambda i: F.size(F.filter(F.slice(words, i, length), lambda x: ~x.isin("0", "1", "2"))))


def _item_windows(items: DataFrame, verbatim: bool) -> DataFrame:
    """item_id, verbatim, length, item_at and window for all windows that may match."""
    words, length = F.col("words"), F.col("length")
    rows = items.select("item_id", (plain_words if verbatim else template_words)(F.col("text")).alias("words")).withColumn(
        "length", F.least(F.size("words"), F.lit(WINDOW))).where("length > 0")
    return rows.select("item_id", "length", F.posexplode(F.arrays_zip(
        _windows(words, verbatim, length).alias("window"), _plain_words(words, length).alias("plain")))).where(
        F.lit(verbatim) | (F.col("col.plain") >= LEAST_PLAIN)).select(
        "item_id", F.lit(verbatim).alias("verbatim"), "length", F.col("pos").alias("item_at"), F.col("col.window").alias("window"))


def _probes(item_windows: DataFrame, shared: DataFrame, least_share: float) -> DataFrame:
    """item_id and window of the rarest windows, so many that no document can hold an item without one of them.

    A wording that many items and documents share, such as a standard
    instruction, then brings no pairs together by itself. A large enough share
    meets any choice of the other windows and one more; a long enough run
    covers a whole block of half its length.
    """
    times = shared.groupBy("window").agg(F.count(F.lit(1)).alias("times"))
    own, block = "item_id, verbatim", f"item_at div {(LEAST_RUN + 1) // 2}"
    placed = item_windows.join(times, "window", "left").withColumn(
        "times", F.expr(f"max(coalesce(times, 0)) over (partition by {own}, item_at)")).withColumn(
        "rank", F.expr(f"dense_rank() over (partition by {own} order by times, item_at)")).withColumn(
        "windows", F.expr(f"max(rank) over (partition by {own})")).withColumn(
        "in_block", F.expr(f"dense_rank() over (partition by {own}, {block} order by times, item_at)"))
    return placed.where((F.col("rank") <= F.col("windows") - F.ceil(F.lit(least_share) * F.col("windows")) + 1)
                        | (F.col("in_block") == 1)).select("item_id", "window").distinct()


def _held(hits: DataFrame, lengths: DataFrame, least_share: float) -> DataFrame:
    """doc_id, item_id, verbatim and share where the share or one unbroken run of windows is large enough."""
    pair = ["doc_id", "item_id", "verbatim"]
    shares = hits.select(*pair, "item_at").distinct().groupBy(pair).agg(F.count(F.lit(1)).alias("n")).join(
        lengths, ["item_id", "verbatim"]).select(*pair, "n", (F.col("n") / F.col("windows")).alias("share"))
    # Only pairs with enough windows for a run, but too small a share, need a look at their order.
    open_ = shares.where((F.col("share") < least_share) & (F.col("n") >= LEAST_RUN))
    runs = hits.join(open_.select(pair), pair, "left_semi").withColumn("run", F.expr(
        "item_at - row_number() over (partition by doc_id, item_id, verbatim, shift order by item_at)")).groupBy(
        *pair, "shift", "run").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_RUN).select(pair).distinct()
    return shares.where(F.col("share") >= least_share).unionByName(open_.join(runs, pair, "left_semi")).drop("n")


def _slots(rows: DataFrame, key: str) -> DataFrame:
    """Each placeholder of each text, by position: (key, at, value, thing).

    thing is the word after a number, unless it is a common one such as "of",
    which may refer to a quantity named before.
    """
    common = [w.lower() for w in OPENERS]
    following = lambda words: F.transform(words, lambda w, i: F.struct(w.alias("value"), F.get(words, i + 1).alias("next")))
    return rows.select(key, F.posexplode(_once(_valued_words(F.col("text")), following)).alias("at", "slot")).where(
        F.col("slot.value").contains(_MARK)).select(
        key, "at", F.regexp_replace("slot.value", r"\s+", " ").alias("value"),
        F.when(F.col("slot.value").startswith("0") & ~F.col("slot.next").isin(common), F.col("slot.next")).alias("thing"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """doc_id, item_id, share and changed for each benchmark item that a document holds.

    share is the part of the item's windows found in the document; changed says
    whether any number, name or unit within the matching windows differs. Case, punctuation and line breaks
    do not matter. A document also holds an item of which it quotes a long passage,
    however small its share. Short items count when the document has all their words
    in a row, even a single one; with other values they are recognised from four
    plain words on. NULL and wordless texts and rows with a NULL id match nothing. Repeated rows give one result; empty tables
    give none, and other columns are ignored.
    """
    items = benchmark.select("item_id", F.col("text").cast("string")).where(
        "item_id is not null and text is not null").dropDuplicates()
    item_windows = stored(_item_windows(items, False).unionByName(_item_windows(items, True)), "item-windows")
    lengths = item_windows.groupBy("item_id", "verbatim").agg(F.countDistinct("item_at").alias("windows"))

    texts = documents.select("doc_id", F.col("text").cast("string")).where("doc_id is not null and text is not null")
    # Short windows are made only in the lengths that short items have.
    kinds = sorted(map(tuple, item_windows.select("verbatim", "length").distinct().collect())) or [(True, WINDOW)]
    words = texts.select("doc_id", template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("plain"))
    doc_windows = words.select("doc_id", F.explode(F.array(*(
        _windows(F.col("plain" if verbatim else "template"), verbatim, length) for verbatim, length in kinds))).alias(
        "windows")).select("doc_id", F.posexplode("windows").alias("doc_at", "window"))
    few = item_windows.count() <= BROADCAST_WINDOWS
    small = F.broadcast if few else lambda df: df
    shared = stored(doc_windows.join(small(item_windows.select("window").distinct()), "window", "left_semi"), "shared-windows")
    pairs = shared.join(small(_probes(item_windows, shared, least_share)), "window").select("doc_id", "item_id").distinct()
    # A window that recurs in the document counts once in the share.
    hits = stored(pairs.join(small(item_windows), "item_id").join(shared, ["doc_id", "window"]).select(
        "doc_id", "item_id", "verbatim", "item_at", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct(), "hits")
    pair = ["doc_id", "item_id"]
    likely = _held(hits, lengths, least_share).select(pair).distinct()
    hits = stored(hits.join(likely, pair, "left_semi"), "likely-hits")

    # Each placeholder is compared where the windows that cover it lie in the document.
    item_slots = _slots(items, "item_id").withColumnRenamed("value", "old")
    spans = hits.where("not verbatim").select(*pair, "shift", "item_at")
    covered = spans.join(F.broadcast(item_slots) if few else item_slots, "item_id").where(
        F.col("at").between(F.col("item_at"), F.col("item_at") + WINDOW - 1)).select(
        *pair, "shift", "old", "thing", (F.col("at") + F.col("shift")).alias("at")).distinct()
    doc_slots = _slots(texts.join(likely.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id").select(
        "doc_id", "at", F.col("value").alias("new")).distinct()
    # A value that became more other values than it counted things tells chance from rewording.
    compared = stored(covered.join(doc_slots, ["doc_id", "at"]).groupBy(*pair, "shift", "old").agg(
        F.countDistinct(F.when(F.col("new") != F.col("old"), F.col("new"))).alias("others"),
        F.countDistinct("thing").alias("things")).groupBy(*pair, "shift").agg(
        F.max(F.col("others") > F.greatest("things", F.lit(1))).alias("unlike"), F.max(F.col("others") > 0).alias("differs")),
        "compared")
    alike = hits.join(compared.where("unlike").select(*pair, "shift", F.lit(False).alias("verbatim")),
                      [*pair, "shift", "verbatim"], "left_anti")
    found = _held(alike, lengths, least_share).groupBy(pair).agg(F.max("share").alias("share"))
    changed = compared.groupBy(pair).agg(F.max("differs").alias("differs"))
    return found.join(changed, pair, "left").select(*pair, "share", F.coalesce("differs", F.lit(False)).alias("changed"))

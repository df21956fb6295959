"""Change-aware upsert of normalised source rows into a master table.

The merge is a type-1 slowly changing dimension with audit columns:

* a master row whose key matches one source row is updated when any tracked
  attribute differs (``update``), else kept (``unchanged``);
* a master row that no source row matches is kept (``retained``);
* a source row whose key matches no master row is inserted with a fresh id
  (``insert``); nothing is ever deleted.

Keys match by plain equality and a NULL key matches nothing, so rows with a
NULL key skip the joins altogether: they cannot match, and keeping them out
of the join stops them from piling into one shuffle partition. The update
side is a left outer join of the master with the source and the insert side
a left anti join of the source with the master's keys; both let adaptive
execution broadcast whichever side turns out small at run time and split
skewed keys, which a single full outer join would not allow.

A master row matched by two or more source rows makes the whole merge fail
before anything is written (:class:`MergeCardinalityError`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.airports import AIRPORT_MERGE, MergeSpec
from tarmac.functions import null_default
from tarmac.operators.keys import high_water_mark, number_rows

ACTIONS = ("insert", "update", "unchanged", "retained")


class MergeCardinalityError(RuntimeError):
    """Source rows would update one master row more than once."""

    def __init__(self, keys, total=None):
        #: The first offending keys in order; ``total`` says how many there are.
        self.keys = list(keys)
        self.total = len(self.keys) if total is None else total
        super().__init__(
            f"merge refused: {self.total} master key(s) matched by several "
            f"source rows, e.g. {self.keys[:10]}")


def ts_literal(value) -> Column:
    """A run time as a ``timestamp_ntz`` literal, independent of time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def _unkeyed(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNull())


def _s(name: str) -> str:
    return f"s_{name}"


def change_condition(spec: MergeSpec = AIRPORT_MERGE, target=F.col,
                     source=lambda c: F.col(_s(c))) -> Column:
    """True when a matched master row must be updated; never NULL.

    Text: the master value, NULL read as one space, differs from the source
    value. Numbers: exact inequality, no tolerance. A comparison with a NULL
    operand is unknown; unknown counts as false once, after the OR, so a NULL
    source never triggers and a NULL master coordinate is not backfilled
    alone.
    """
    terms = [null_default(target(c)) != source(c) for c in spec.text_columns]
    terms += [target(c) != source(c) for c in spec.number_columns]
    return F.coalesce(reduce(lambda a, b: a | b, terms), F.lit(False))


def _source_side(source: DataFrame, spec: MergeSpec) -> DataFrame:
    return _keyed(source, spec.key).select(
        spec.key, F.col(spec.source_id).alias(_s(spec.source_id)),
        *[F.col(c).alias(_s(c)) for c in spec.tracked],
        F.lit(True).alias("_matched"))


def joined_with_source(master: DataFrame, source: DataFrame,
                       spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Keyed master rows, each with its matching source row (if any).

    Adds the source values as ``s_<column>``, ``_matched`` and ``_changed``.
    A master row matched by several source rows appears once per match.
    """
    joined = _keyed(master, spec.key).join(_source_side(source, spec), spec.key, "left")
    return joined.withColumn(
        "_changed", F.col("_matched").isNotNull() & change_condition(spec))


def match_join(master: DataFrame, source: DataFrame,
               spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Every (master row, source row) pair with equal, non-NULL keys."""
    pairs = _keyed(master, spec.key).join(_source_side(source, spec), spec.key, "inner")
    return pairs.select(F.col(spec.id_column).alias("t_id"),
                        F.col(_s(spec.source_id)).alias("s_id"), spec.key,
                        change_condition(spec).alias("changed"))


def new_rows(master: DataFrame, source: DataFrame,
             spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Source rows whose key matches no master row; NULL keys always count."""
    master_keys = _keyed(master, spec.key).select(spec.key)
    matched_none = _keyed(source, spec.key).join(master_keys, spec.key, "left_anti")
    return matched_none.select(*source.columns).unionByName(_unkeyed(source, spec.key))


def retained_rows(master: DataFrame, source: DataFrame,
                  spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Master rows that no source row matches; NULL keys always count."""
    source_keys = _keyed(source, spec.key).select(spec.key)
    untouched = _keyed(master, spec.key).join(source_keys, spec.key, "left_anti")
    return untouched.select(*master.columns).unionByName(_unkeyed(master, spec.key))


def cardinality_violations(master: DataFrame, source: DataFrame,
                           spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Keys held by at least one master row and at least two source rows.

    Source keys are counted first (map-side partial aggregation keeps a hot
    key to one row per task) and only the repeated ones are kept, normally a
    handful. Master keys are then semi-joined against that short list, so
    the master is scanned for its key column but never grouped or shuffled
    as a whole.
    """
    source_counts = (_keyed(source, spec.key).groupBy(spec.key)
                     .agg(F.count(F.lit(1)).alias("source_rows"))
                     .where(F.col("source_rows") > 1))
    target_counts = (_keyed(master, spec.key).select(spec.key)
                     .join(source_counts.select(spec.key), spec.key, "left_semi")
                     .groupBy(spec.key).agg(F.count(F.lit(1)).alias("target_rows")))
    return (target_counts.join(source_counts, spec.key, "inner")
            .select(spec.key, "target_rows", "source_rows"))


def check_cardinality(master: DataFrame, source: DataFrame,
                      spec: MergeSpec = AIRPORT_MERGE) -> None:
    """Raise :class:`MergeCardinalityError` when the merge must not run.

    The error counts every offending key and carries the first 100 of them;
    :func:`cardinality_violations` gives them all as a table.
    """
    violations = cardinality_violations(master, source, spec).select(spec.key)
    offending = violations.orderBy(spec.key).limit(100).collect()
    if offending:
        total = len(offending) if len(offending) < 100 else violations.count()
        raise MergeCardinalityError([r[0] for r in offending], total)


def _apply_changes(joined: DataFrame, master_columns, run_ts,
                   spec: MergeSpec) -> DataFrame:
    """Master columns after the update rule, plus ``action``."""
    update = F.col("_changed")
    outputs = []
    for name in master_columns:
        if name in spec.tracked:
            outputs.append(F.when(update, F.col(_s(name))).otherwise(F.col(name)).alias(name))
        elif name == spec.modified:
            outputs.append(F.when(update, ts_literal(run_ts)).otherwise(F.col(name)).alias(name))
        elif name == spec.version:
            outputs.append(F.when(update, F.col(name) + F.lit(1)).otherwise(F.col(name))
                           .alias(name))
        else:
            outputs.append(F.col(name))
    action = (F.when(F.col("_matched").isNull(), F.lit("retained"))
              .when(update, F.lit("update")).otherwise(F.lit("unchanged")))
    return joined.select(*outputs, action.alias("action"))


def insert_keys(master: DataFrame, source: DataFrame, spec: MergeSpec = AIRPORT_MERGE,
                first_id=None, id_col: str = "id", max_id: int | None = None,
                key_order: bool = True) -> DataFrame:
    """Unmatched source rows numbered with fresh ids in ``id_col``.

    ids are consecutive above the master's highest id (0 for an empty
    master), or from ``first_id`` when that is higher, in the order of key,
    attributes and source id; they never collide with existing ids.
    ``max_id``, when the caller knows the master's highest id (a snapshot
    records it), saves a scan of the id column. ``key_order`` False skips
    the global sort and numbers rows in their partition order.
    """
    if max_id is None:
        base = high_water_mark(master, spec.id_column, first_id)
    else:
        base = max(int(max_id), int(first_id) - 1 if first_id is not None else 0)
    order = spec.insert_order if key_order else ()
    return number_rows(new_rows(master, source, spec), order, base, id_col=id_col)


def _insert_rows(master: DataFrame, source: DataFrame, run_ts, spec: MergeSpec,
                 first_id=None, max_id: int | None = None, key_order: bool = True) -> DataFrame:
    """New master rows for unmatched source rows, with fresh ids and audit values."""
    numbered = insert_keys(master, source, spec, first_id, id_col="_new_id", max_id=max_id,
                           key_order=key_order)
    fields = {f.name: f.dataType for f in master.schema.fields}
    outputs = []
    for name, dtype in fields.items():
        if name == spec.id_column:
            outputs.append(F.col("_new_id").alias(name))
        elif name == spec.key or name in spec.tracked:
            outputs.append(F.col(name).cast(dtype).alias(name))
        elif name in (spec.created, spec.modified):
            outputs.append(ts_literal(run_ts).alias(name))
        elif name == spec.version:
            outputs.append(F.lit(0).cast(dtype).alias(name))
        else:
            outputs.append(F.lit(None).cast(dtype).alias(name))
    return numbered.select(*outputs, F.lit("insert").alias("action"))


def merge_insert(master: DataFrame, source: DataFrame, run_ts,
                 spec: MergeSpec = AIRPORT_MERGE, first_id=None) -> DataFrame:
    """Master rows to insert: one per unmatched source row, NULL keys included.

    ids are consecutive above the master's highest id (or from ``first_id``),
    in the order of key and attributes; created = modified = ``run_ts``;
    version 0; other master columns NULL.
    """
    return _insert_rows(master, source, run_ts, spec, first_id).drop("action")


def merge_update(master: DataFrame, source: DataFrame, run_ts,
                 spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Updated versions of master rows matched by exactly one changed source row."""
    once = (_keyed(source, spec.key).groupBy(spec.key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == 1).select(spec.key))
    single = source.join(once, spec.key, "left_semi")
    joined = joined_with_source(master, single, spec).where(F.col("_changed"))
    return _apply_changes(joined, master.columns, run_ts, spec).drop("action")


def merge_upsert(master: DataFrame, source: DataFrame, run_ts,
                 spec: MergeSpec = AIRPORT_MERGE, first_id=None,
                 check: bool = True, max_id: int | None = None,
                 key_order: bool = True) -> DataFrame:
    """The merged master: one row per master row plus one per inserted row.

    Adds ``action`` (``insert``, ``update``, ``unchanged`` or ``retained``).
    Updates take all tracked source values, NULLs included; ``modified``
    becomes ``run_ts`` and ``version`` goes up by one (NULL stays NULL).
    Raises :class:`MergeCardinalityError` first when the merge must not run.
    Columns the master has beyond the standard ones are kept on update and
    NULL on insert. ``key_order`` False numbers new rows without a global sort.
    """
    if check:
        check_cardinality(master, source, spec)
    joined = joined_with_source(master, source, spec)
    matched_or_kept = _apply_changes(joined, master.columns, run_ts, spec)
    null_keys = _unkeyed(master, spec.key).withColumn("action", F.lit("retained"))
    inserted = _insert_rows(master, source, run_ts, spec, first_id, max_id, key_order)
    return matched_or_kept.unionByName(null_keys).unionByName(inserted)


def merge_counts(merged: DataFrame) -> DataFrame:
    """One row: rows updated, inserted, unchanged and retained, and affected."""
    counts = merged.agg(*[F.count_if(F.col("action") == a).alias(a) for a in ACTIONS])
    return counts.select(
        F.col("update").alias("updated"), F.col("insert").alias("inserted"),
        "unchanged", "retained",
        (F.col("update") + F.col("insert")).alias("affected"))


MERGE_COUNTS_SCHEMA = T.StructType([T.StructField(c, T.LongType(), True) for c in
                                    ("updated", "inserted", "unchanged", "retained",
                                     "affected")])


def audit_columns(merged: DataFrame, spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """The audit values of each merged row next to what the merge did to it."""
    return merged.select(spec.key, "action", spec.created, spec.modified, spec.version)


def changed_attributes(master: DataFrame, source: DataFrame,
                       spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """For every updated master row, each tracked attribute whose value moved.

    NULL-safe: NULL to a value and a value to NULL count, so values that
    ride along with another change are listed too. Text attributes fill
    ``old_text``/``new_text``, numbers ``old_number``/``new_number``.
    """
    joined = joined_with_source(master, source, spec).where(F.col("_changed"))
    return _differences(joined, spec, "old", "new").withColumnRenamed(spec.id_column, "t_id")


def unresolved_differences(master: DataFrame, source: DataFrame,
                           spec: MergeSpec = AIRPORT_MERGE) -> DataFrame:
    """Values of matched but unchanged master rows that still differ from their source row.

    The change rule never brings them over: a NULL in the source, a NULL
    master number, or NULL master text against a single space.
    """
    joined = joined_with_source(master, source, spec).where(
        F.col("_matched").isNotNull() & ~F.col("_changed"))
    return _differences(joined, spec, "master", "feed")


def _differences(joined: DataFrame, spec: MergeSpec, old: str, new: str) -> DataFrame:
    """A row for each tracked attribute whose two values differ, NULL equal to NULL only."""
    none_text = F.lit(None).cast("string")
    none_number = F.lit(None).cast("double")
    entries = []
    for name in spec.tracked:
        is_text = name in spec.text_columns
        before, after = F.col(name), F.col(_s(name))
        entries.append(F.when(~before.eqNullSafe(after), F.struct(
            F.lit(name).alias("column_name"),
            (before.cast("string") if is_text else none_text).alias(f"{old}_text"),
            (after.cast("string") if is_text else none_text).alias(f"{new}_text"),
            (none_number if is_text else before.cast("double")).alias(f"{old}_number"),
            (none_number if is_text else after.cast("double")).alias(f"{new}_number"))))
    return (joined
            .select(spec.id_column, spec.key, F.explode(F.array_compact(F.array(*entries))).alias("c"))
            .select(spec.id_column, spec.key, "c.*"))

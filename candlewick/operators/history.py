"""Type-2 history of the raw bar table, versioned by load stamp.

Rules of a snapshot of raw table R onto history H (key = symbol with case, and
price_date):

* per key only R's rows with the greatest non-NULL ``ingested_at`` t count,
  identical rows once; NULL stamps never count;
* a key with no open version (``valid_to`` NULL) gets one version per counted row;
* a key whose open versions' latest ``updated_at`` is before t has all its open
  versions closed at t and gets one version per counted row;
* anything else -- an equal or older stamp, or open versions without any
  ``updated_at`` -- changes nothing, and keys absent from R stay open.

A second application changes nothing.  Closed versions are never joined: only the
open ones meet the change rows, so the cost of a snapshot follows the number of
keys, not the length of the history.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.indicators import changed_columns
from candlewick.functions.keys import scd_id
from candlewick.functions.parsing import ntz_literal
from candlewick.schemas import BAR_COLUMNS, HISTORY_COLUMNS, KEY, MEASURES

DEFAULT_AS_OF = _dt.datetime(2026, 12, 27, 12, 0, 0)


def _lazy(df: DataFrame) -> DataFrame:
    return df


# A ``stage`` hook receives intermediate results that a plan reads more than once
# (change rows, added versions).  Left lazy, Spark recomputes them per use; jobs
# pass a function that materializes them once (``DataFrame.checkpoint``).
Stage = Callable[[DataFrame], DataFrame]


def counted_rows(raw: DataFrame) -> DataFrame:
    """Per key, the distinct rows carrying the key's greatest non-NULL load stamp.
    The distinct runs first, as a partial aggregate, so repeated copies collapse
    map-side before the window's exchange."""
    stamped = raw.select(*BAR_COLUMNS).where(F.col("ingested_at").isNotNull()).distinct()
    latest = F.max("ingested_at").over(Window.partitionBy(*KEY))
    return stamped.withColumn("_t", latest).where(F.col("ingested_at") == F.col("_t")).drop("_t")


def open_state(history: DataFrame) -> DataFrame:
    """Per key with open versions: their number and latest non-NULL updated_at."""
    return (history.where(F.col("valid_to").isNull())
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n_open"), F.max("updated_at").alias("_u")))


def snapshot_changes(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Change rows of a snapshot: every counted row of a key that gets a new version,
    with ``change_type`` ('insert' or 'update'), the stamp ``_t`` and ``closed``
    (open versions the change closes)."""
    return change_rows(counted_rows(raw).join(open_state(history), KEY, "left"))


def change_rows(counted: DataFrame) -> DataFrame:
    """Those of the counted rows, each beside its key's ``open_state``, that get a new version."""
    change = (F.when(F.col("_n_open").isNull(), F.lit("insert"))
              .when(F.col("_u").isNotNull() & (F.col("ingested_at") > F.col("_u")), F.lit("update")))
    return (counted.withColumn("change_type", change).where(F.col("change_type").isNotNull())
            .select("change_type", *BAR_COLUMNS, F.col("ingested_at").alias("_t"),
                    F.coalesce(F.col("_n_open"), F.lit(0)).cast("long").alias("closed")))


def with_open_state(history: DataFrame, batches: DataFrame, order_col: str) -> DataFrame:
    """Batch rows, each beside the ``open_state`` that a snapshot of its batch finds if the
    batches are applied onto ``history`` one by one.  ``batches`` needs one row per key and batch.

    An earlier batch has left one open version of the key if its stamp was later than those of
    the versions it found; open versions without any stamp stay."""
    earlier = Window.partitionBy(*KEY).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    found = (batches.join(open_state(history), KEY, "left")
             .withColumn("_earlier", F.max("ingested_at").over(earlier)))
    replaced = F.col("_earlier").isNotNull() & (F.col("_n_open").isNull() | (F.col("_earlier") > F.col("_u")))
    return found.select(order_col, *BAR_COLUMNS, F.when(replaced, F.lit(1)).otherwise(F.col("_n_open")).alias("_n_open"),
                        F.when(replaced, F.col("_earlier")).otherwise(F.col("_u")).alias("_u"))


def new_versions(changes: DataFrame) -> DataFrame:
    """History rows opened by change rows (or any rows with a stamp ``_t``)."""
    return changes.select(
        *BAR_COLUMNS,
        F.col("_t").alias("updated_at"), F.col("_t").alias("valid_from"),
        F.lit(None).cast(T.TimestampNTZType()).alias("valid_to"),
        scd_id("symbol", "price_date", "_t").alias("scd_id"))


def close_open_versions(history: DataFrame, closings: DataFrame) -> DataFrame:
    """Set ``valid_to`` of every open version whose key appears in ``closings``
    (key, ``_close_at``; one row per key).  Closed versions pass through."""
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    still_open = history.where(F.col("valid_to").isNull()).join(closings, KEY, "left")
    reopened = still_open.select(
        *[F.coalesce(F.col("_close_at"), F.col("valid_to")).alias("valid_to") if c == "valid_to" else F.col(c)
          for c in HISTORY_COLUMNS])
    return closed.unionByName(reopened)


def price_history_snapshot(history: DataFrame, raw: DataFrame, stage: Stage = _lazy) -> DataFrame:
    """The whole new history after snapshotting ``raw`` onto ``history``."""
    changes = stage(snapshot_changes(history, raw))
    closings = (changes.where(F.col("change_type") == "update")
                .select(*KEY, F.col("_t").alias("_close_at")).distinct())
    return close_open_versions(history.select(*HISTORY_COLUMNS), closings).unionByName(new_versions(changes))


def initial_history_snapshot(raw: DataFrame) -> DataFrame:
    """First snapshot onto an empty history: one open version per counted row."""
    counted = counted_rows(raw).withColumn("_t", F.col("ingested_at"))
    return new_versions(counted)


def history_changes(history: DataFrame, raw: DataFrame) -> DataFrame:
    """The version rows a snapshot would add, as a change list."""
    changes = snapshot_changes(history, raw)
    return changes.select("change_type", "symbol", "price_date", F.col("_t").alias("updated_at"),
                          scd_id("symbol", "price_date", "_t").alias("scd_id"),
                          F.when(F.col("change_type") == "update", F.col("closed")).otherwise(F.lit(0)).cast("long").alias("closed"))


def versions_at(history: DataFrame, at: _dt.datetime | str) -> DataFrame:
    """Whole versions current at ``at``: started at or before it and not yet ended.
    A plain filter, pushed down to the Parquet scan."""
    moment = ntz_literal(at)
    return history.where(F.col("valid_from").isNotNull() & (F.col("valid_from") <= moment)
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def history_as_of(history: DataFrame, at: _dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Bars as the history showed them at ``at``, with their validity."""
    return versions_at(history, at).select(*KEY, *MEASURES, "valid_from", "valid_to", "scd_id")


def history_integrity_check(history: DataFrame) -> DataFrame:
    """Keys whose versions break the type-2 rules, one row per key and problem:
    'many_open', 'overlap', 'bad_interval', 'null_from', with the number of rows
    involved.  Overlaps are found with a sweep over each key's versions sorted by
    start (running maximum of earlier ends, next start), never by pairing rows.
    Versions with an empty interval overlap only their exact copies."""
    h = history.select(*HISTORY_COLUMNS)
    far = ntz_literal("9999-12-31 00:00:00")
    started = h.where(F.col("valid_from").isNotNull())
    end = F.coalesce(F.col("valid_to"), far)
    nonempty = F.col("valid_from") < end
    sweep = Window.partitionBy(*KEY).orderBy("valid_from", "_end", "_empty")
    earlier = sweep.rowsBetween(Window.unboundedPreceding, -1)
    # The same order backwards: frames that reach back are kept up row by row.
    later = Window.partitionBy(*KEY).orderBy(F.desc("valid_from"), F.desc("_end"), F.desc("_empty")).rowsBetween(
        Window.unboundedPreceding, -1)
    swept = (started.withColumn("_end", end).withColumn("_empty", ~nonempty)
             .withColumn("_max_end_before", F.max(F.when(~F.col("_empty"), F.col("_end"))).over(earlier))
             .withColumn("_next_start", F.min(F.when(~F.col("_empty"), F.col("valid_from"))).over(later))
             .withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*HISTORY_COLUMNS))))
    overlapping = ((~F.col("_empty") & ((F.col("_max_end_before") > F.col("valid_from"))
                                        | (F.col("_next_start") < F.col("_end"))))
                   | (F.col("_copies") > 1))
    overlap = (swept.where(overlapping).groupBy(*KEY).agg(F.count(F.lit(1)).alias("versions"))
               .withColumn("problem", F.lit("overlap")))
    per_key = h.groupBy(*KEY).agg(
        F.count_if(F.col("valid_to").isNull()).alias("many_open"),
        F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("bad_interval"),
        F.count_if(F.col("valid_from").isNull()).alias("null_from"))
    others = per_key.selectExpr(
        "symbol", "price_date",
        "stack(3, 'many_open', IF(many_open > 1, many_open, 0), 'bad_interval', bad_interval, "
        "'null_from', null_from) AS (problem, versions)").where(F.col("versions") > 0)
    return (others.unionByName(overlap.select(*KEY, "problem", "versions"))
            .select(*KEY, "problem", F.col("versions").cast("long")))


def price_restatements(history: DataFrame) -> DataFrame:
    """Versions whose measures differ from the key's previous distinct version
    (ordered by valid_from, then scd_id, NULLs first), with the names of the
    differing columns.  Mere re-stamps with equal values are not listed."""
    versions = history.select(*HISTORY_COLUMNS).distinct()
    w = Window.partitionBy(*KEY).orderBy(F.col("valid_from").asc_nulls_first(), F.col("scd_id").asc_nulls_first())
    prev = versions.select(*KEY, "valid_from", *MEASURES,
                           *[F.lag(c).over(w).alias(f"p_{c}") for c in MEASURES],
                           F.row_number().over(w).alias("_rn"))
    diff = prev.withColumn("changed", changed_columns(MEASURES, "p_", ""))
    return (diff.where((F.col("_rn") > 1) & (F.size("changed") > 0))
            .select(*KEY, "valid_from", F.col("p_close").alias("previous_close"), "close", "changed"))


def history_key_timeline(history: DataFrame, symbol: str | None = None,
                         price_date: _dt.date | str | None = None) -> DataFrame:
    """Distinct versions of every bar, or of the chosen ones, numbered in validity order,
    with the names of the measures that differ from the version before.  The list is
    empty for a mere re-stamp and NULL for the first version."""
    chosen = history.select(*HISTORY_COLUMNS)
    if symbol is not None:
        chosen = chosen.where(F.col("symbol") == symbol)
    if price_date is not None:
        chosen = chosen.where(F.col("price_date") == F.lit(price_date).cast("date"))
    order = ["valid_from", "scd_id", "valid_to", "updated_at", "ingested_at", *MEASURES]
    w = Window.partitionBy(*KEY).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    numbered = chosen.distinct().select("*", F.row_number().over(w).alias("version"),
                                        *[F.lag(c).over(w).alias(f"p_{c}") for c in MEASURES])
    changed = F.when(F.col("version") > 1, changed_columns(MEASURES, "p_", ""))
    return numbered.select(*KEY, "version", "valid_from", "valid_to", *MEASURES, "scd_id", changed.alias("changed"))


def history_version_churn(history: DataFrame) -> DataFrame:
    """Per day on which versions were opened: how many opened, how many were a
    key's first version, how many only re-stamped unchanged measures and how many
    restated them.  Re-stamps are what makes a load-stamp history grow daily."""
    versions = history.select(*HISTORY_COLUMNS).distinct()
    w = Window.partitionBy(*KEY).orderBy(F.col("valid_from").asc_nulls_first(), F.col("scd_id").asc_nulls_first())
    prev = versions.select("valid_from", *MEASURES, *[F.lag(c).over(w).alias(f"p_{c}") for c in MEASURES],
                           F.row_number().over(w).alias("_rn"))
    same = F.lit(True)
    for c in MEASURES:
        same = same & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    kind = F.when(F.col("_rn") == 1, F.lit("first")).when(same, F.lit("restamp")).otherwise(F.lit("restatement"))
    return (prev.where(F.col("valid_from").isNotNull()).withColumn("_kind", kind)
            .groupBy(F.to_date("valid_from").alias("version_date")).agg(
                F.count(F.lit(1)).alias("opened"),
                F.count_if(F.col("_kind") == "first").alias("first_versions"),
                F.count_if(F.col("_kind") == "restamp").alias("restamps"),
                F.count_if(F.col("_kind") == "restatement").alias("restatements")))


def history_reconcile(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Keys where the raw table and the open versions disagree: 'new' (no open
    version), 'pending' (raw stamp later than the open versions), 'drift' (a raw
    row whose measures match no open version, NULL equal to NULL) and 'orphan'
    (open version of a key absent from the raw table)."""
    stored = raw.groupBy(*KEY).agg(F.max("ingested_at").alias("_t"), F.count(F.lit(1)).alias("_rows"))
    state = open_state(history)
    stored_values = raw.select(*KEY, *MEASURES).distinct()
    open_values = history.where(F.col("valid_to").isNull()).select(*KEY, *MEASURES).distinct()
    cond = [stored_values[c].eqNullSafe(open_values[c]) for c in KEY + MEASURES]
    drifting = (stored_values.join(open_values, cond, "left_anti").select(*KEY).distinct()
                .withColumn("_drift", F.lit(True)))
    both = stored.join(state, KEY, "full_outer").join(drifting, KEY, "left")
    status = (F.when(F.col("_rows").isNotNull() & F.col("_n_open").isNull(), F.lit("new"))
              .when(F.col("_rows").isNull() & F.col("_n_open").isNotNull(), F.lit("orphan"))
              .when(F.col("_t").isNotNull() & F.col("_u").isNotNull() & (F.col("_t") > F.col("_u")), F.lit("pending"))
              .when(F.col("_drift").isNotNull(), F.lit("drift")))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(*KEY, "status")


def snapshot_sequence(history: DataFrame, raw: DataFrame, batches: DataFrame,
                      order_col: str = "_order", stage: Stage = _lazy) -> DataFrame:
    """History after snapshotting ``raw`` onto ``history`` and then, for each batch
    in ``order_col`` order, upserting the batch into the raw table and
    snapshotting again -- computed in one pass instead of one job per batch.

    After a batch row lands, every raw row of its key carries the row's values,
    and a snapshot only changes keys whose raw rows changed.  So per key the
    batches form a sequence of stamps, and a batch row opens a version exactly
    when its stamp is later than every stamp that opened a version before it
    (and than the key's open versions).  Each new version ends where the next
    one of its key starts.  ``batches`` needs one row per key and batch.

    Plan: the first snapshot's change rows are computed once; the open state after
    it is derived from them without building the intermediate history; every
    version that gets closed is closed by one join with a per-key table of
    closing stamps."""
    changes = stage(snapshot_changes(history, raw))
    first_close = (changes.where(F.col("change_type") == "update")
                   .select(*KEY, F.col("_t").alias("_t0")).distinct())
    changed = changes.groupBy(*KEY).agg(F.max("_t").alias("_u"))
    untouched = open_state(history).join(changed.select(*KEY), KEY, "left_anti").select(*KEY, "_u")
    state = untouched.unionByName(changed).withColumn("_has_open", F.lit(True))
    seq = Window.partitionBy(*KEY).orderBy(order_col)
    events = (batches.where(F.col("ingested_at").isNotNull()).select(*BAR_COLUMNS, order_col)
              .join(state, KEY, "left")
              .withColumn("_prior", F.max("ingested_at").over(seq.rowsBetween(Window.unboundedPreceding, -1))))
    blocked = F.col("_has_open").isNotNull() & F.col("_u").isNull()
    threshold = F.greatest(F.col("_u"), F.col("_prior"))
    added = stage(events.where(~blocked & (threshold.isNull() | (F.col("ingested_at") > threshold)))
                  .withColumn("_t", F.col("ingested_at"))
                  .withColumn("_next", F.lead("_t").over(seq))
                  .withColumn("_rank", F.row_number().over(seq)))
    later_close = added.where(F.col("_rank") == 1).select(*KEY, F.col("_t").alias("_t1"))
    closing = first_close.join(later_close, KEY, "full_outer")
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    reopened = history.where(F.col("valid_to").isNull()).join(closing, KEY, "left").select(
        *[F.coalesce("_t0", "_t1").alias(c) if c == "valid_to" else F.col(c) for c in HISTORY_COLUMNS])
    first_versions = new_versions(changes).drop("valid_to").join(later_close, KEY, "left").select(
        *[F.col("_t1").alias(c) if c == "valid_to" else F.col(c) for c in HISTORY_COLUMNS])
    later_versions = added.select(
        *BAR_COLUMNS, F.col("_t").alias("updated_at"), F.col("_t").alias("valid_from"),
        F.col("_next").alias("valid_to"), scd_id("symbol", "price_date", "_t").alias("scd_id"))
    return closed.unionByName(reopened).unionByName(first_versions).unionByName(later_versions)


def merge_restamped_versions(history: DataFrame) -> DataFrame:
    """The history with consecutive versions joined where no price or volume changed.

    A daily re-fetch gives every bar a new version, mostly with the old values.  A version
    goes on from the one before it if it starts when that one ends and all measures are
    equal.  Each unbroken chain becomes its last version, valid from the start of its first.
    Versions that were never valid (no start, or an end not after it) pass unchanged, and exact
    copies count once.  One exchange by key serves the de-duplication and all windows."""
    versions = history.select(*HISTORY_COLUMNS).repartition(*KEY).distinct()
    never_valid = F.col("valid_from").isNull() | F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False))
    order = [F.col("valid_from"), F.col("valid_to").asc_nulls_last(), "scd_id", "updated_at", "ingested_at", *MEASURES]
    by_key = Window.partitionBy(*KEY, "_never").orderBy(*order)
    same = [F.col(c).eqNullSafe(F.lag(c).over(by_key)) for c in MEASURES]
    goes_on = F.col("valid_from") == F.lag("valid_to").over(by_key)
    for equal in same:
        goes_on = goes_on & equal
    linked = (versions.withColumn("_never", never_valid)
              .withColumn("_goes_on", ~F.col("_never") & F.coalesce(goes_on, F.lit(False))))
    chain_start = F.last(F.when(~F.col("_goes_on"), F.col("valid_from")), ignorenulls=True).over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = ~F.coalesce(F.lead("_goes_on").over(by_key), F.lit(False))
    return (linked.withColumn("_start", chain_start).withColumn("_ends", ends).where("_ends")
            .withColumn("valid_from", F.when(~F.col("_never"), F.col("_start")).otherwise(F.col("valid_from")))
            .select(*HISTORY_COLUMNS))

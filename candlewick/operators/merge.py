"""Keyed upserts into the raw bar table.

The upsert is unconditional: a stored row whose key equals a batch key takes the
batch row's measures and load stamp, NULLs and older stamps included; batch keys
not stored are appended; nothing is deleted and stored repeats stay repeated.

Several ordered batches are applied in one pass instead of one job per batch:
as every later batch overwrites an earlier one, the result equals a single
upsert of each key's row from its last batch.  ``latest_per_key`` picks that row
with ``max_by`` -- a partial aggregate, so a key present in many batches is
combined map-side before the shuffle.

Plan shape of ``upsert``: the stored table is joined to the (small, per-key
unique) batch with a left join and the new keys are found through a semi join
of stored keys against batch keys.  When the batch is small, adaptive execution
turns both joins into broadcast joins after measuring it, and the stored table
is only scanned and rewritten, never shuffled; a large batch (a full replay)
falls back to sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.schemas import BAR_COLUMNS, KEY, MEASURES

VALUE_COLUMNS = MEASURES + ["ingested_at"]


def latest_per_key(batches: DataFrame, order_col: str = "_order") -> DataFrame:
    """Per key, the values of the row from the last batch in ``order_col`` order.
    Keys must be unique inside one batch (callers reject batches that repeat a key)."""
    value = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (batches.groupBy(*KEY).agg(F.max_by(value, F.col(order_col)).alias("_v"))
            .select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS]))


def upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Unconditional upsert of ``batch`` (one row per key) into ``target``."""
    incoming = batch.select(*KEY, F.struct(*[F.col(c) for c in VALUE_COLUMNS]).alias("_v"))
    updated = target.select(*BAR_COLUMNS).join(incoming, KEY, "left").select(
        *KEY,
        *[F.when(F.col("_v").isNotNull(), F.col(f"_v.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS])
    stored_keys = target.select(*KEY).join(incoming.select(*KEY), KEY, "left_semi")
    appended = incoming.join(stored_keys, KEY, "left_anti").select(
        *KEY, *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS])
    return updated.unionByName(appended)


def apply_batches(target: DataFrame, batches: DataFrame, order_col: str = "_order") -> DataFrame:
    """Apply ordered batches, each an unconditional upsert, in one pass."""
    return upsert(target, latest_per_key(batches, order_col))


def repeated_key_batches(batches: DataFrame, batch_col: str) -> DataFrame:
    """Batches that hold some (symbol, price_date) key more than once, with the
    number of such keys."""
    return (batches.groupBy(batch_col, *KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .groupBy(batch_col).agg(F.count(F.lit(1)).alias("repeated_keys")))


def key_effects(target: DataFrame, batches: DataFrame, batch_col: str, order_col: str = "_order") -> DataFrame:
    """Per batch: keys it inserts (absent from the table just before it is applied)
    and keys it updates, when all batches are applied in ``order_col`` order."""
    stored = target.select(*KEY).distinct().withColumn("_stored", F.lit(True))
    tagged = (batches.select(batch_col, *KEY, order_col)
              .withColumn("_first", F.min(order_col).over(Window.partitionBy(*KEY))).join(stored, KEY, "left"))
    inserted = F.col("_stored").isNull() & (F.col(order_col) == F.col("_first"))
    return tagged.groupBy(batch_col).agg(
        F.count_if(inserted).alias("inserted"),
        F.count_if(~inserted).alias("updated"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that turn ``old`` into ``new``, as ``change`` (removed or added) and the columns
    of ``new``.  NULL equals NULL, and a row comes as often as its numbers of copies differ."""
    sides = [df.select(*new.columns, F.lit(n).alias("_n")) for df, n in ((old, -1), (new, 1))]
    surplus = sides[0].unionByName(sides[1]).groupBy(*new.columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    copies = F.explode(F.array_repeat(F.when(F.col("_n") > 0, "added").otherwise("removed"), F.abs("_n").cast("int")))
    return surplus.select(copies.alias("change"), *new.columns)

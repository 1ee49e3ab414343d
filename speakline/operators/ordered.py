"""Order-dependent column computations that stay balanced under key skew.

A window partitioned only by `recording_id` sends a whole recording to one task,
and one long recording may hold a large share of the archive. Every running
computation here is done in two levels instead:

1. Rows are cut into *blocks*: a column that is monotone in the sort order and
   bounded in rows per value (for example `word_idx div 4096`).
2. A small per-block summary is aggregated (partial aggregation before the
   shuffle) and scanned per key (`exclusive_prefix`), itself in two levels:
   blocks are grouped into super-blocks of SUPER_BLOCK blocks, the super-block
   totals are scanned per key, and each super-block's blocks are scanned
   inside it.
3. The block results are joined back on `(keys, block)`, and a window partitioned
   by `(keys, block)` finishes the job inside each block.

No task sees more than one block of rows, SUPER_BLOCK block summaries, or one
summary per SUPER_BLOCK blocks of a key, whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"

# Block summaries per super-block in the two-level scan of block summaries.
SUPER_BLOCK = 4096


def exclusive_prefix(per_block: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add `_off_<c>` for each column c: the sum of c over the key's earlier blocks.

    `per_block` has one row per (keys, _block). The scan runs in two levels,
    so one key with very many blocks is still spread over many tasks.
    """
    keys = list(keys)
    sup = F.floor(F.col(BLOCK) / F.lit(SUPER_BLOCK)).cast("long")
    staged = per_block.withColumn("_super", sup)
    totals = staged.groupBy(*keys, "_super").agg(*[F.sum(c).alias(c) for c in columns])
    before_super = Window.partitionBy(*keys).orderBy("_super").rowsBetween(Window.unboundedPreceding, -1)
    super_off = totals.select(
        *keys,
        "_super",
        *[F.coalesce(F.sum(c).over(before_super), F.lit(0)).alias(f"_soff_{c}") for c in columns],
    )
    before_block = (
        Window.partitionBy(*keys, "_super").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        staged.join(super_off, [*keys, "_super"])
        .select(
            *per_block.columns,
            *[
                (F.col(f"_soff_{c}") + F.coalesce(F.sum(c).over(before_block), F.lit(0))).alias(f"_off_{c}")
                for c in columns
            ],
        )
    )


def block_of(c: Column | str, size: int) -> Column:
    """Block number of a non-negative, increasing integer column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col.cast("double") / F.lit(float(size))).cast("long")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value: Column | str,
    name: str,
    block: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add `name`: the sum of `value` over earlier rows (and this one when `inclusive`).

    Rows are ordered by `order` within `keys`; `block` must not decrease along
    that order. The result keeps the column `_block`.
    """
    val = F.col(value) if isinstance(value, str) else value
    keys = list(keys)
    staged = df.withColumn(BLOCK, block).withColumn("_val", val.cast("long"))
    totals = staged.groupBy(*keys, BLOCK).agg(F.sum("_val").alias("_block_total"))
    offsets = exclusive_prefix(totals, keys, ["_block_total"]).select(
        *keys, BLOCK, F.col("_off__block_total").alias("_block_offset")
    )
    inner = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        staged.join(offsets, [*keys, BLOCK])
        .withColumn(name, F.col("_block_offset") + F.coalesce(F.sum("_val").over(inner), F.lit(0)))
        .drop("_val", "_block_offset")
    )


def fill_from_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    block: Column,
) -> DataFrame:
    """Add `_forward` (last non-null `value` at or before the row) and `_first`
    (first non-null `value` of the key), for forward then backward filling."""
    keys = list(keys)
    staged = df.withColumn(BLOCK, block)
    known = F.col(value).isNotNull()
    per_block = staged.groupBy(*keys, BLOCK).agg(
        F.max_by(F.col(value), F.when(known, F.col(order))).alias("_block_last"),
        F.min_by(F.col(value), F.when(known, F.col(order))).alias("_block_first"),
    )
    # Two levels, as in `exclusive_prefix`: the last known value of each
    # super-block is carried across super-blocks, then across blocks inside.
    per_block = per_block.withColumn("_super", F.floor(F.col(BLOCK) / F.lit(SUPER_BLOCK)).cast("long"))
    supers = per_block.groupBy(*keys, "_super").agg(
        F.max_by("_block_last", F.when(F.col("_block_last").isNotNull(), F.col(BLOCK))).alias("_super_last")
    )
    super_carry = supers.select(
        *keys,
        "_super",
        F.last("_super_last", ignorenulls=True)
        .over(Window.partitionBy(*keys).orderBy("_super").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_super_carry"),
    )
    firsts = per_block.groupBy(*keys).agg(
        F.min_by("_block_first", F.when(F.col("_block_first").isNotNull(), F.col(BLOCK))).alias("_first")
    )
    inside = Window.partitionBy(*keys, "_super").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    per_block = (
        per_block.join(super_carry, [*keys, "_super"])
        .join(firsts, keys)
        .select(
            *keys,
            BLOCK,
            F.coalesce(
                F.last("_block_last", ignorenulls=True).over(inside), F.col("_super_carry")
            ).alias("_carry"),
            "_first",
        )
    )
    inner = Window.partitionBy(*keys, BLOCK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        staged.join(per_block, [*keys, BLOCK])
        .withColumn(
            "_forward", F.coalesce(F.last(value, ignorenulls=True).over(inner), F.col("_carry"))
        )
        .drop("_carry", BLOCK)
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    index: str,
    columns: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the columns of the row whose `index` is one less, for a dense index.

    This is an equi-join on `(keys, index)`, so it shuffles by the full key and
    never gathers a recording in one task.
    """
    keys = list(keys)
    prev = df.select(
        *keys,
        (F.col(index) + F.lit(1)).alias(index),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    return df.join(prev, [*keys, index], "left")


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    column: str,
    name: str,
    block: Column,
) -> DataFrame:
    """Add `name`: the value of `column` on the next row in `order` within `keys`
    (null on the last row). `column` must be non-null."""
    keys = list(keys)
    staged = df.withColumn(BLOCK, block)
    heads = staged.groupBy(*keys, BLOCK).agg(F.min_by(column, order).alias("_head"))
    following = heads.select(
        *keys,
        BLOCK,
        F.lead("_head").over(Window.partitionBy(*keys).orderBy(BLOCK)).alias("_next_head"),
    )
    inner = Window.partitionBy(*keys, BLOCK).orderBy(order)
    return (
        staged.join(following, [*keys, BLOCK])
        .withColumn(name, F.coalesce(F.lead(column).over(inner), F.col("_next_head")))
        .drop("_next_head", BLOCK)
    )

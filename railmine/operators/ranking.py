"""Distributed ranks and row numbers without a single-partition window.

A window ordered over a whole table (or over a handful of labels) runs in one task per partition key.
These helpers split the order into blocks, count each block, turn the small table of block counts
into offsets, and number rows within their block, so every step is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railmine.functions.text import as_column

#: Rows that one task ranks, about.
BLOCK_ROWS = 100_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def row_numbers(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Number the rows 1..N in input order, like ``zipWithIndex``, with no sort and no shuffle of rows.

    Each row's id holds its input partition and its position in that partition. One small job
    counts the rows of every partition; their running totals (one row per partition) are joined back
    as a broadcast, which is bounded by the number of partitions. The input must be a deterministic
    plan (a scan, or a checkpointed table), as for ``zipWithIndex``.
    """
    ided = df.withColumn("_rid", F.monotonically_increasing_id())
    part = F.shiftright("_rid", _ROW_BITS)
    sizes = ided.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = ided.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    position = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return numbered.withColumn(name, F.col("_offset") + position + F.lit(1)).drop("_rid", "_part", "_offset")


def ranks_within(
    df: DataFrame,
    group: str | None,
    order: Sequence[str],
    name: str = "rank",
) -> DataFrame:
    """Rank rows 1..n within ``group`` by ``order`` (ties broken arbitrarily), in blocks of about ``BLOCK_ROWS`` rows.

    The first order column must be numeric and roughly uniform (a hash works well): it decides the
    block by range. Block counts are a small table of ``groups x blocks`` rows; their running totals
    are joined back as a broadcast and ``row_number`` runs within (group, block) only.
    """
    first = as_column(order[0])
    lo_hi = df.agg(F.min(first).alias("lo"), F.max(first).alias("hi"), F.count(F.lit(1)).alias("rows")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    blocks = lo_hi["rows"] // BLOCK_ROWS + 1
    width = max((float(hi) - float(lo)) / blocks, 1e-300)
    block = F.least(F.floor((first.cast("double") - F.lit(float(lo))) / F.lit(width)), F.lit(blocks - 1))
    keyed = df.withColumn("_block", block.cast("int"))
    gcols = [as_column(group)] if group else []
    counts = keyed.groupBy(*gcols, "_block").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    if group:
        w = Window.partitionBy(as_column(group)).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    join_cols = ([group] if group else []) + ["_block"]
    inner = Window.partitionBy(*gcols, "_block").orderBy(*[as_column(c) for c in order])
    return (
        keyed.join(F.broadcast(offsets), join_cols)
        .withColumn(name, F.col("_offset") + F.row_number().over(inner))
        .drop("_block", "_offset")
    )


def running_totals(
    df: DataFrame,
    group: str,
    value: str,
    weight: str,
    blocks: int = 64,
    name: str = "running",
) -> DataFrame:
    """Inclusive running sum of ``weight`` within ``group`` ordered by ``value`` (unique per group).

    Blocks are ranges of ``value`` cut at approximate quantiles of the distinct values of each group,
    so each block holds about the same number of rows however skewed the weights are.
    """
    probs = [i / blocks for i in range(1, blocks)]
    bounds = df.groupBy(as_column(group)).agg(
        F.percentile_approx(as_column(value), probs, 10 * blocks).alias("_bounds")
    )
    keyed = df.join(F.broadcast(bounds), group).withColumn(
        "_block", F.size(F.filter("_bounds", lambda b: b < as_column(value)))
    ).drop("_bounds")
    counts = keyed.groupBy(as_column(group), "_block").agg(F.sum(weight).alias("_n"))
    w = Window.partitionBy(as_column(group)).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    inner = (
        Window.partitionBy(as_column(group), "_block")
        .orderBy(as_column(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        keyed.join(F.broadcast(offsets), [group, "_block"])
        .withColumn(name, F.col("_offset") + F.sum(weight).over(inner))
        .drop("_block", "_offset")
    )


def stable_unit_hash(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the given values.

    The first eight hex digits of ``md5('<seed>:<v1>:<v2>...')`` divided by 2^32; nulls are spelled
    as empty text. It is the same on every partitioning and in any order.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(as_column(c).cast("string"), F.lit("")) for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(1 << 32))

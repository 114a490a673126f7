"""Order-dependent building blocks that stay distributed when one key is hot.

* ``values_at_ranks``: exact nearest-rank percentiles from per-value counts, so a hot group ships
  distinct values, not rows, to its task.
* ``sliced_running``: running positions and sums per key, computed per (key, slice) and stitched with
  the prefix of earlier slices, so one key's history is spread over many tasks.
* ``dense_ids``: consecutive new ids without a single-partition window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """For each group, the value at each requested 1-based position of its ascending order.

    ``positions`` maps an output name to a function of the group's count ``n`` giving the position,
    for example ``lambda n: F.ceil(F.lit(0.95) * n)`` for the nearest-rank 95th percentile. The
    group count is returned as ``n``. Null values are left out.
    """
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w_cum = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*group_cols)
    ranked = counts.withColumn("_cum", F.sum("_c").over(w_cum)).withColumn("_n", F.sum("_c").over(w_all))
    aggs = [
        F.min(F.when(F.col("_cum") >= pos(F.col("_n")), F.col(value_col))).alias(name)
        for name, pos in positions.items()
    ]
    return ranked.groupBy(*group_cols).agg(F.max("_n").alias("n"), *aggs)


def sliced_running(
    df: DataFrame,
    keys: Sequence[str],
    slice_col: str,
    order_cols: Sequence[Column],
    sum_cols: Sequence[str] = (),
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Adds ``_pos`` (1-based position within the key in ``order_cols`` order) and, for each column
    c, ``_cum_c`` (running sum through the row) and ``_runmax_c`` (running max).

    ``slice_col`` must not decrease along the order (a day or hour of the leading time column, or a
    block of a dense line number). Rows are windowed per (key, slice); a small per-slice summary
    carries the totals of earlier slices, so no task holds a whole key.
    """
    keys = list(keys)
    w_in = Window.partitionBy(*keys, slice_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    inner = df.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, slice_col).orderBy(*order_cols)))
    for c in sum_cols:
        inner = inner.withColumn(f"_run_{c}", F.sum(c).over(w_in))
    for c in max_cols:
        inner = inner.withColumn(f"_rmax_{c}", F.max(c).over(w_in))

    summary = df.groupBy(*keys, slice_col).agg(
        F.count(F.lit(1)).alias("_sn"),
        *[F.sum(c).alias(f"_ss_{c}") for c in sum_cols],
        *[F.max(c).alias(f"_sm_{c}") for c in max_cols],
    )
    w_prev = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        *keys,
        slice_col,
        F.coalesce(F.sum("_sn").over(w_prev), F.lit(0)).alias("_off_n"),
        *[F.sum(f"_ss_{c}").over(w_prev).alias(f"_off_{c}") for c in sum_cols],
        *[F.max(f"_sm_{c}").over(w_prev).alias(f"_offm_{c}") for c in max_cols],
    )
    out = inner.join(offsets, on=[*keys, slice_col], how="inner").withColumn("_pos", F.col("_off_n") + F.col("_rn"))
    for c in sum_cols:
        out = out.withColumn(
            f"_cum_{c}",
            F.when(F.col(f"_off_{c}").isNull(), F.col(f"_run_{c}")).otherwise(F.col(f"_off_{c}") + F.col(f"_run_{c}")),
        )
    for c in max_cols:
        out = out.withColumn(f"_runmax_{c}", F.greatest(F.col(f"_offm_{c}"), F.col(f"_rmax_{c}")))
    drop = ["_rn", "_off_n"] + [f"_run_{c}" for c in sum_cols] + [f"_off_{c}" for c in sum_cols]
    drop += [f"_rmax_{c}" for c in max_cols] + [f"_offm_{c}" for c in max_cols]
    return out.drop(*drop)


def dense_ids(df: DataFrame, order_col: str, base: Column, block: int = 1 << 20) -> DataFrame:
    """Adds ``new_id`` = base + 1, base + 2, ... in ``order_col`` order (a unique long).

    Rows are counted per block of ``order_col`` values; block offsets come from the small per-block
    table, and ids inside a block from a window over that block only.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    counts = blocked.groupBy("_blk").agg(F.count(F.lit(1)).alias("_bn"))
    offsets = counts.select(
        "_blk",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_boff"),
    )
    rn = F.row_number().over(Window.partitionBy("_blk").orderBy(order_col))
    return (
        blocked.withColumn("_rn", rn)
        .join(F.broadcast(offsets), "_blk")
        .withColumn("new_id", (base + F.col("_boff") + F.col("_rn")).cast("long"))
        .drop("_blk", "_rn", "_boff")
    )

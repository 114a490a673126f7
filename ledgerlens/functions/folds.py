"""Ordered per-key folds that stream instead of grouping.

A fold whose decisions depend on earlier decisions of the same key (a withdrawal is accepted only
if the balance left by the accepted ones before it allows it) cannot be a running sum. Rows are
hash-partitioned by key and sorted within each partition; a Pandas function then walks the Arrow
batches of the partition in order and carries the key's state from batch to batch. No key is ever
materialised as a whole group, so a hot account costs time in its task but not memory. The per-row
step works on integer cents held in numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_sorted(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    step: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``step`` over each partition with rows clustered by ``key`` and ordered by
    ``order_cols`` within it."""
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clustered = df.repartition(parts, F.col(key)).sortWithinPartitions(key, *order_cols)
    return clustered.mapInPandas(step, schema)


def to_cents(c: str) -> F.Column:
    """Exact decimal(15,2) money as a long number of cents."""
    return (F.col(c) * F.lit(100)).cast("long")


def from_cents(c: str) -> F.Column:
    return (F.col(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(15,2)")

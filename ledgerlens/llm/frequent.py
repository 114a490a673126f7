"""The most frequent keys of a table of counts, for tables that every task gets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 16  # classes of counts between one power of two and the next


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Rows of ``counts`` with the largest ``n``, at most ``limit``.

    Counts fall into some hundred classes. All rows of a class stay or go, so a filter finds them: no task gathers
    candidates of others, and the driver gets no more than it asked for.
    """
    size = F.floor(F.log2("n") * STEPS)
    left, least = limit, None
    for r in counts.where("n > 0").groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        left -= r["count"]
        if left < 0:
            break
        least = r["size"]
    return counts.where(F.lit(False) if least is None else (F.col("n") > 0) & (size >= least))

"""Add columns computed from a text column in one pass over Arrow batches.

A scorer is built once per task and called with lists of texts. Batches are cut into slices of a few
megabytes first, so the memory of a Python worker doesn't depend on how long the texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

# Texts of one slice -> one list or Arrow array for each new column.
Scorer = Callable[[list[str]], tuple]


class Remembered:
    """A worker's memory of recent results, for about twice ``size`` keys.

    When the recent half is full it becomes the older half, and what was older and not used since goes.
    """

    def __init__(self, size: int = 150_000, longest: int = 48):
        self.size, self.longest = size, longest
        self.recent: dict = {}
        self.older: dict = {}

    def ready(self) -> dict:
        """The recent half, with room for the words of one more text."""
        if len(self.recent) >= self.size:
            self.older, self.recent = self.recent, {}
        return self.recent

    def get(self, key: str):
        value = self.recent.get(key)
        if value is None:
            value = self.older.get(key)
            if value is not None:
                self.ready()[key] = value
        return value

    def put(self, key: str, value) -> None:
        if len(key) <= self.longest:
            self.ready()[key] = value


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, n in enumerate(sizes):
        if total and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def with_scores(df: DataFrame, text: str, fields: str, build: Callable[[], Scorer]) -> DataFrame:
    """``df`` with the columns of ``fields`` (a schema string) that ``build()`` computes from ``text``.

    A column of ``df`` that has the name of a new column is replaced.
    """
    new = StructType.fromDDL(fields)
    kept = df.select(*[df[f"`{c}`"] for c in df.columns if c not in new.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = [f.type for f in to_arrow_schema(new)]
        score = build()
        for batch in batches:
            for part in slices(batch, text):
                columns = [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(score(texts_of(part, text)), types)]
                yield pa.RecordBatch.from_arrays(part.columns + columns, part.schema.names + new.names)

    return kept.mapInArrow(run, StructType(kept.schema.fields + new.fields))

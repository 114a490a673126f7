"""Runs of bytes as numbers: texts over a small alphabet, and how often each run occurs.

The most frequent bytes get symbols of their own and all others share the last
one, so a table over all runs of four symbols has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices, texts_of

SYMBOLS = 40


class Alphabet:
    """``size`` symbols: ``size - 1`` bytes of ``order``, most frequent first, and one for the rest."""

    def __init__(self, order: list[int], size: int = SYMBOLS, fold_case: bool = False):
        self.size, self.fold_case = size, fold_case
        self.symbol = np.full(256, size - 1, np.int32)
        for i, b in enumerate(order[:size - 1]):
            self.symbol[b] = i
        if fold_case:
            self.symbol[65:91] = self.symbol[97:123]
        self.blank = int(self.symbol[32])

    def runs(self, text: str, length: int) -> np.ndarray:
        """One number for each byte: it and the ``length - 1`` symbols before it, blanks before the start."""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
        s = np.concatenate([np.full(length - 1, self.blank, np.int32), self.symbol[data]])
        out = s[:len(data)].copy()
        for k in range(1, length):
            out *= self.size
            out += s[k:k + len(data)]
        return out


def frequent_bytes(table: DataFrame, fold_case: bool = False) -> list[int]:
    """All bytes of a table's texts, most frequent first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                joined = "".join(texts_of(part, "text"))
                data = (joined.lower() if fold_case else joined).encode("utf-8", "replace")
                total += np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    sums = table.select("text").mapInArrow(count, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n"))
    return [r.byte for r in sums.where("n > 0").orderBy(F.desc("n"), "byte").collect()]


def run_counts(table: DataFrame, alphabet: Alphabet, length: int) -> np.ndarray:
    """How often each run of ``length`` symbols occurs in a table's texts."""
    cells = alphabet.size ** length

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for text in texts_of(part, "text"):
                    np.add.at(total, alphabet.runs(text, length), 1)
        run = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(total[run])], ["run", "n"])

    sums = table.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(cells)
    out[sums.column("run").to_numpy()] = sums.column("n").to_numpy()
    return out

"""Language identification by prediction by partial matching (PPM) over bytes.

For each language, a tree of contexts of up to three bytes holds what followed them in a sample of
labelled texts. A byte's code length under the frozen trees is that of the longest context that has
seen it, plus the escapes from longer ones. The language that codes a text shortest is predicted.
The trees of all languages are merged, one level of contexts at a time, into sorted tables of the runs of
bytes that occur, so whole texts are scored with array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices, texts_of, with_scores

SAMPLE = 1000  # labelled texts of each language to learn from, about
SAMPLED = 20_000  # labelled texts to learn from, about; with very many languages each has fewer
LENGTH = 4  # bytes of a run: a context and what follows it
UNITS = 1024  # of a code length, to one bit
UNKNOWN = "und"
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def runs_of(text: str) -> np.ndarray:
    """One number for each byte, with A-Z lower-cased: it and the three before it, spaces before the start."""
    data = np.frombuffer(b" " * (LENGTH - 1) + text.encode("utf-8", "replace"), np.uint8)
    s = LOWER[data]
    return s[:-3] << 24 | s[1:-2] << 16 | s[2:-1] << 8 | s[3:]


def sums_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``keys``, sorted, and the sum of their rows of ``values``."""
    order = np.argsort(keys, kind="stable")
    distinct, start = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(values[order], start, axis=0) if len(keys) else values


@dataclass
class Level:
    """Runs of one length in any language, with their bits in each, and the bits to leave each of their contexts."""

    runs: np.ndarray
    bits: np.ndarray  # run x language, in UNITS
    contexts: np.ndarray
    escapes: np.ndarray  # context x language, in UNITS


def code_lengths(runs: np.ndarray, counts: np.ndarray, length: int = LENGTH) -> list[Level]:
    """Levels from single bytes up to runs of ``length``; ``counts`` has a row for each run and a column for each language.

    A context that was followed n times, by d different bytes, codes a known byte with c / (n + d) and leaves
    d / (n + d) to the escape to the context without its first byte. Below single bytes all 256 are as likely.
    """
    runs, counts = sums_by(runs, counts)
    shorter = code_lengths(runs & np.uint32((1 << 8 * (length - 1)) - 1), counts, length - 1) if length > 1 else []
    contexts, n = sums_by(runs >> np.uint32(8), counts)
    _, d = sums_by(runs >> np.uint32(8), (counts > 0).astype(float))
    escapes = np.log2((n + d) / np.maximum(d, 1), out=np.zeros(n.shape), where=d > 0)
    at = np.searchsorted(contexts, runs >> np.uint32(8))
    if shorter:
        tail = runs & np.uint32((1 << 8 * (length - 1)) - 1)
        below = shorter[-1].bits[np.searchsorted(shorter[-1].runs, tail)] / UNITS
    else:
        below = np.full(counts.shape, 8.0)
    known = np.log2(np.maximum(n + d, 1)[at] / np.maximum(counts, 1))
    in_units = lambda x: np.minimum(np.rint(x * UNITS), 65535).astype(np.uint16)
    return [*shorter, Level(runs, in_units(np.where(counts > 0, known, escapes[at] + below)), contexts, in_units(escapes))]


def found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """The code length of all ``runs`` together, in each language."""
        total = np.zeros(len(self.languages))
        for length in range(LENGTH, 0, -1):
            level = self.levels[length - 1]
            at, known = found(level.runs, runs)
            total += level.bits.take(at[known], axis=0).sum(axis=0, dtype=np.int64)
            runs = runs[~known]
            at, known = found(level.contexts, runs >> np.uint32(8))
            total += level.escapes.take(at[known], axis=0).sum(axis=0, dtype=np.int64)
            runs = runs & np.uint32((1 << 8 * (length - 1)) - 1)
        return total / UNITS + 8 * len(runs)


def run_counts(texts: DataFrame) -> DataFrame:
    """``lang, run, n`` over ``text`` and ``lang``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                of: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(part.column("lang").to_pylist(), texts_of(part, "text")):
                    of.setdefault(lang, []).append(runs_of(text))
                for lang, runs in of.items():
                    run, n = np.unique(np.concatenate(runs), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(run), pa.string()), pa.array(run.astype(np.int64)), pa.array(n)], ["lang", "run", "n"])

    return texts.select("text", "lang").mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))


def fit_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from ``text`` and ``lang``: about ``sample`` texts of each language, picked by a hash of text and id.

    Languages with fewer texts have all of them. Rows without a text or a language don't count.
    """
    known = labelled.where("text is not null and lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [])
    each = min(sample, max(1, SAMPLED // len(languages)))
    shares = labelled.sparkSession.createDataFrame([(x, each / n) for x, n in sizes.items()], "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(1 << 30)
    picked = known.join(F.broadcast(shares), "lang").where(place < F.col("share"))
    table = run_counts(picked).toArrow()
    column = np.searchsorted(np.array(languages, object), np.array(table.column("lang").to_pylist(), object))
    runs, row = np.unique(table.column("run").to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(runs), len(languages)))
    counts[row, column] = table.column("n").to_numpy()
    return LanguageModel(languages, code_lengths(runs, counts)) if len(runs) else LanguageModel([], [])


def predict_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``, the prediction's probability if all languages are as likely.

    Texts that are null or have no letter, and all texts if nothing was learned, are ``und`` with score
    0. Ties go to the language first in the alphabet. Columns with these names are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def build():
        m = sent.value

        def score(texts):
            names, scores = [], []
            for t in texts:
                if not m.languages or not any(map(str.isalpha, t)):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                runs = runs_of(t)
                bits = sum(m.bits(runs[i:i + (1 << 16)]) for i in range(0, len(runs), 1 << 16))
                best = int(bits.argmin())
                names.append(m.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            return names, scores

        return score

    return with_scores(df, text, "lang_pred string, score double", build)

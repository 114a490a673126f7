"""Compress vectors to four bytes: one codebook entry for each quarter of a vector.

Components are scaled to integers, so that all distances and means are exact and every run gives the same
codes. A task sorts the distinct parts of its rows into a lexicographic trie and walks it depth first. The
distances from all entries to a common prefix are added up once for every part below it; at the leaves the
nearest entry is taken, and the part counts there as often as it occurs. Only sums per entry leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm.stored import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1024.0  # components of this size or more take no part, so that doubles hold every distance exactly
ROWS = 1 << 15  # vectors whose parts share one trie
LEAVES = 2048  # leaves that are finished together
SHARED = 4  # a level is worth walking if each of its branches holds at least so many leaves


def prepared(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, whole``: vectors of finite numbers as integers, of the length that most have."""
    v = F.col("embedding")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= LARGEST))
    whole = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    good = vectors.where(v.isNotNull() & (F.size(v) > 0) & ~odd)
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size(v) == (length.n if length else 0)).select("vec_id", "label", whole.alias("whole"))


def cut(flat: np.ndarray, rows: int) -> np.ndarray:
    """Integers of ``rows`` vectors as (part, row, place), with zeros behind a length that four doesn't divide."""
    wide = flat.astype(np.float64).reshape(rows, -1)
    wide = np.pad(wide, ((0, 0), (0, -wide.shape[1] % PARTS)))
    return np.ascontiguousarray(wide.reshape(rows, PARTS, -1).transpose(1, 0, 2))


def finish(leaves: np.ndarray, depth: int, shared: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries of leaves that have their first ``depth`` places, and so ``shared``, in common."""
    rest, own = leaves[:, depth:], entries[:, depth:]
    far = (rest * rest).sum(1)[:, None] - 2 * (rest @ own.T) + ((own * own).sum(1) + shared)
    code = far.argmin(1)
    return code, far[np.arange(len(code)), code]


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each leaf (the lowest of equals) and its squared distance.

    ``leaves`` are distinct parts in lexicographic order, so every trie node is a run of them.
    """
    code, error = np.empty(len(leaves), np.int64), np.empty(len(leaves))
    nodes = [(0, len(leaves), 0, np.zeros(len(entries)))]
    while nodes:
        low, high, depth, shared = nodes.pop()
        if depth < leaves.shape[1]:
            value = leaves[low:high, depth]
            first = np.concatenate([[0], np.flatnonzero(value[1:] != value[:-1]) + 1])
            if high - low >= SHARED * len(first):
                ends = np.append(first[1:], high - low)
                below = shared + (value[first][:, None] - entries[:, depth]) ** 2
                nodes.extend((low + a, low + b, depth + 1, far) for a, b, far in zip(first[::-1], ends[::-1], below[::-1]))
                continue
        for a in range(low, high, LEAVES):
            b = min(a + LEAVES, high)
            code[a:b], error[a:b] = finish(leaves[a:b], depth, shared, entries)
    return code, error


def distinct_parts(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, which of them each row is, and how often each occurs."""
    order = np.lexsort(part.T[::-1])
    ordered = part[order]
    new = np.concatenate([[True], (ordered[1:] != ordered[:-1]).any(1)])
    which = np.empty(len(part), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which, np.bincount(which)


def tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined until they hold enough rows to share a trie."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def parts_of(table: pa.Table) -> np.ndarray:
    return cut(table.column("whole").combine_chunks().flatten().to_numpy(), table.num_rows)


def entry_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For every entry in use, how many parts of this task are nearest to it, and their sums by place."""
    counts = np.zeros(codebooks.shape[:2], np.int64)
    sums = np.zeros(codebooks.shape, np.int64)
    for table in tables(batches):
        if table.num_rows:
            for p, part in enumerate(parts_of(table)):
                leaves, _, times = distinct_parts(part)
                code, _ = nearest_entries(leaves, codebooks[p])
                counts[p] += np.bincount(code, times, len(codebooks[p])).astype(np.int64)
                for place in range(leaves.shape[1]):
                    sums[p, :, place] += np.bincount(code, times * leaves[:, place], len(codebooks[p])).astype(np.int64)
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
        "n": pa.array(counts[part, entry], pa.int64()), "sums": pa.array(sums[part, entry].tolist(), pa.list_(pa.int64()))})


def codes(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``vec_id, label, code, error`` of every vector."""
    for table in tables(batches):
        if not table.num_rows:
            continue
        chosen, error = np.empty((table.num_rows, PARTS), np.uint8), np.zeros(table.num_rows)
        for p, part in enumerate(parts_of(table)):
            leaves, which, _ = distinct_parts(part)
            code, far = nearest_entries(leaves, codebooks[p])
            chosen[:, p] = code[which]
            error += far[which]
        for batch in pa.table({
            "vec_id": table.column("vec_id"), "label": table.column("label"),
            "code": pa.array([row.tobytes().hex() for row in chosen], pa.string()),
            "error": pa.array(error.astype(np.int64), pa.int64())}).to_batches():
            yield batch


def fit_codebooks(whole: DataFrame, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks as (part, entry, place) for the vectors of ``prepared``; None if there are none.

    They start as the parts of the vectors with the least ids, one for each id. In every round each entry becomes the
    mean, rounded down, of the parts nearest to it; entries without any stay. At most ``PARTS * ENTRIES`` rows of sums
    come to the driver in a round.
    """
    by_id = whole.where("vec_id is not null").groupBy("vec_id").agg(F.min("whole").alias("whole"))
    first = [r.whole for r in by_id.orderBy("vec_id").limit(ENTRIES).collect()]
    if not first:
        return None
    codebooks = cut(np.array(first), len(first))
    for _ in range(rounds):
        # The codebooks of this round are bound now; the loop's variable changes before later rounds run.
        sums = whole.mapInArrow(lambda batches, now=codebooks: entry_sums(batches, now), "part int, entry int, n long, sums array<long>")
        places = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(codebooks.shape[2])]
        codebooks = codebooks.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *places).collect():
            codebooks[part, entry] = [t // n for t in total]
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 in hex of all components as decimal integers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every vector of ``vec_id, embedding, label``.

    ``code`` names the nearest entry of each part in hex, ``error`` is the squared distance of the integers, and
    ``label_error`` its sum over rows of the same label (null is one too). Null and empty vectors, vectors with a null,
    non-finite or very large component (``LARGEST``) and those of another length than most have no row. Repeated rows
    each have one, as do rows without an id, which start no codebook. Other columns are ignored.
    """
    whole = stored(prepared(vectors), "whole-vectors")
    codebooks = fit_codebooks(whole)
    if codebooks is None:
        codebooks = np.zeros((PARTS, 1, 1))
        whole = whole.where("false")
    fields = StructType(whole.select("vec_id", "label").schema.fields + StructType.fromDDL("code string, error long").fields)
    coded = stored(whole.mapInArrow(lambda batches: codes(batches, codebooks), fields), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))

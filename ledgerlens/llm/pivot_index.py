"""Approximate nearest neighbours by cosine with a permutation index.

A vector is represented by the order in which it is near to a fixed set of pivots. Each block of the
index keeps one inverted file per pivot, with the pivot's place in every vector's order. A query adds
up, file by file, how far its own order is from each vector's (the footrule distance), and the vectors
of least distance are ranked again by exact cosine. Queries and index meet block by block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored

PIVOTS = 256  # 362 at most, so that 16 bits hold any footrule distance
BLOCK = 2048  # vectors or queries of one block
RERANKED = 0.1  # share of each block that a query compares exactly


def usable(vector: str) -> Column:
    """Vectors that have a direction: not null or zero, and of finite numbers alone."""
    v = F.col(f"`{vector}`")
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & (F.size(v) > 0) & ~odd & F.exists(v, lambda x: x != 0)


def matrix(table: pa.Table, column: str) -> np.ndarray:
    flat = table.column(column).combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """One row per pivot: its place in the order of pivots by nearness, for every vector."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    out = np.empty(order.shape, np.int16)
    np.put_along_axis(out, order, np.arange(order.shape[1], dtype=np.int16)[None], 1)
    return np.ascontiguousarray(out.T)


def footrule(files: np.ndarray, own: np.ndarray, apart: np.ndarray) -> np.ndarray:
    """How far the order ``own`` is from that of every vector in ``files``; ``apart`` is room of the same shape as those.

    Sums of 16 bits are added and sorted faster than wider ones.
    """
    np.abs(np.subtract(files, own[:, None], out=apart), out=apart)
    return apart.view(np.uint16).sum(0, dtype=np.uint16)


def search_block(queries: pa.Table, index: pa.Table, pivots: np.ndarray, nearest: int, reranked: float) -> pa.Table:
    """The ``nearest`` vectors of one block for each query, by cosine among those of least footrule distance."""
    found: tuple[list, list, list] = ([], [], [])
    if queries.num_rows and index.num_rows:
        index = index.sort_by("vec_id")
        ids, vectors, asked = index.column("vec_id").to_numpy(), matrix(index, "embedding"), matrix(queries, "embedding")
        norms = np.sqrt((vectors * vectors).sum(1))
        files, own = places(vectors / norms[:, None], pivots), places(asked / np.sqrt((asked * asked).sum(1))[:, None], pivots)
        apart = np.empty_like(files)
        compared = max(math.ceil(reranked * len(ids)), nearest + 1)
        for i, name in enumerate(queries.column("vec_id").to_pylist()):
            near = np.sort(np.argsort(footrule(files, own[:, i], apart), kind="stable")[:compared])
            near = near[ids[near] != name]
            cosine = (vectors[near] * asked[i]).sum(1) / (norms[near] * np.sqrt((asked[i] * asked[i]).sum()))
            best = np.lexsort((ids[near], -cosine))[:nearest]
            found[0].extend([name] * len(best))
            found[1].extend(ids[near][best].tolist())
            found[2].extend(cosine[best].tolist())
    return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})


def nearest_vectors(vectors: DataFrame, queries: Column, nearest: int = 5, reranked: float = RERANKED) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other vectors of every row that ``queries`` marks.

    ``vectors`` has ``vec_id`` and ``embedding``. Rows without an id or a direction take no part, nor do
    those with another length than most. Nearness is the cosine in double precision, ties go to the
    smaller id. Pivots are a fixed number of vectors picked by hash; all vectors are indexed. Of
    equal vectors only the ``nearest + 1`` least ids can be among the results, so only those are posted.
    Repeated rows count once.
    """
    good = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", queries.alias("asked"))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = stored(good.where(F.size("embedding") == (length.n if length else 0)), "vectors")
    pivots = np.array([r.embedding for r in good.dropDuplicates(["vec_id"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()], float)
    if len(pivots):
        pivots /= np.sqrt((pivots * pivots).sum(1))[:, None]
    same = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    index = good.dropDuplicates(["vec_id", "embedding"]).withColumn("same", same).where(F.col("same") <= nearest + 1).select("vec_id", "embedding")
    n = good.agg(F.count("*"), F.count_if("asked")).first()
    blocks, asked = (max(1, -(-x // BLOCK)) for x in n)
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = good.where("asked").select("vec_id", "embedding", dealt(asked).alias("q"), every(blocks).alias("b")).groupBy("q", "b")
    right = index.select("vec_id", "embedding", every(asked).alias("q"), dealt(blocks).alias("b")).groupBy("q", "b")
    near = left.cogroup(right).applyInArrow(lambda q, x: search_block(q, x, pivots, nearest, reranked), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.distinct().withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")

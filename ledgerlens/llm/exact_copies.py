"""Exact deduplication with a split for texts that are copied very often.

A Misra-Gries sketch over the digests of all texts names the digests that may be frequent. Their
exact counts and survivors are computed with map-side aggregation and broadcast, a table of at most
``FREQUENT`` rows, so copies of a hot text are settled where they are read. All other digests are
grouped by an ordinary shuffle. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored

FREQUENT = 1000  # texts settled by broadcast, at most
TRACKED = 4096  # digests that each sketch keeps
SKETCHES = 64  # first-level sketches, merged into one


def text_digest(text: str) -> Column:
    """SHA-256 of the whole text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary"), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size`` of the most frequent digests of ``digest, doc_id`` rows, exactly counted."""
    keyed = digests.select("digest", "doc_id", F.xxhash64("digest").alias("item"))
    part = keyed.groupBy((F.spark_partition_id() % SKETCHES).alias("part")).agg(F.expr(f"approx_top_k_accumulate(item, {TRACKED})").alias("sketch"))
    # Grouped by a constant: a task without rows then has no sketch to merge.
    top = part.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch")).select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})")).alias("top"))
    likely = top.where("top.count > 1").select(F.col("top.item").alias("item"))
    return keyed.join(F.broadcast(likely), "item", "left_semi").groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def copy_groups(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents with the same whole text form a group, of which the largest ``doc_id`` stays. Null and
    empty texts form one group. Repeated rows of one document are counted and flagged alike. In a
    group whose ids are all null, ``keep_id`` is null and every row is flagged as kept.
    """
    digests = stored(documents.select("doc_id", text_digest(text).alias("digest")), "digests")
    winners = stored(frequent_winners(digests), "frequent-copies")
    marked = digests.join(F.broadcast(winners), "digest", "left")
    group = Window.partitionBy("digest")
    rare = marked.where("group_size is null").select("digest", "doc_id", F.max("doc_id").over(group).alias("keep_id"), F.count("*").over(group).alias("group_size"))
    return marked.where("group_size is not null").select(rare.columns).union(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with one row of each distinct text: that with the largest ``doc_id``.

    Losing copies of frequent texts are removed where they are read; the rest meet by digest.
    Repeated rows of one document leave one row.
    """
    digests = stored(documents.select("doc_id", text_digest(text).alias("digest")), "digests")
    winners = frequent_winners(digests).select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id"), F.lit(True).alias("_frequent"))
    marked = documents.withColumn("_digest", text_digest(text)).join(F.broadcast(stored(winners, "frequent-copies")), "_digest", "left")
    left = marked.where(F.col("_frequent").isNull() | F.col("doc_id").eqNullSafe(F.col("_keep_id")))
    newest = F.row_number().over(Window.partitionBy("_digest").orderBy(F.col("doc_id").desc_nulls_last()))
    return left.withColumn("_newest", newest).where("_newest = 1").select(*[F.col(f"`{c}`") for c in documents.columns])

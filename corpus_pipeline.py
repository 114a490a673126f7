"""From raw documents to token ids: clean, deduplicate, mix and encode a training corpus.

Each stage takes all that the one before it kept, is written as Parquet and read again by the next, so a
lost executor costs no finished stage. All stages but the last return documents as they were, whatever
other columns these have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_pairs, exact_copies, mixing, near_copies, toxicity
from ledgerlens.llm.jobs import table, vocabulary_file
from ledgerlens.session import scratch_path


USED = ("doc_id", "text", "lang", "source")


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages use, and all others as one, so that none has the name of a stage's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, (F.struct(*others) if others else F.lit(None).cast("string")).alias("_others"))


def unpacked(kept: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``packed`` documents with the columns of ``docs`` again."""
    return kept.select(*[F.col(c) if c in USED else F.col("_others")[c].alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon model, learned from the labelled ones, scores below one half."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return unpacked(toxicity.score_toxicity(packed(docs), model).where("toxicity < 0.5"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return unpacked(exact_copies.drop_copies(packed(docs)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return unpacked(near_copies.drop_near_copies(packed(docs)), docs)


def sample_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which small sources, languages and topics weigh more than in the whole."""
    return unpacked(mixing.mixing_plan(packed(docs)).where("sampled"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text (binary, unsigned 32-bit), and whether they decode to the same text."""
    trip = byte_pairs.round_trip(docs.select(*USED), vocabulary_file())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return trip.select("doc_id", "lang", "source", byte_pairs.n_tokens(F.col("ids")).alias("n_tokens"), "ids", same.alias("lossless"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixing", sample_mixture),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one wrote."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

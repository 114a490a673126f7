"""Jobs over a folder of tables: each reads whole tables and returns one operator's full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import byte_pairs, exact_copies, languages, markov, mixing, near_copies, part_codes, pivot_index, quality, token_counts, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, from its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    return byte_pairs.token_digests(table(spark, folder, "documents"), vocabulary_file())


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact_copies.copy_groups(table(spark, folder, "documents"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mixing_plan(table(spark, folder, "documents")).drop("text")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts.token_budget(table(spark, folder, "documents"), vocabulary_file())


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of fold 0 of 5 are held out of learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels").where(fold(5) != 0))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of fold 2 of 4 are held out of learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(documents.where(fold(4) != 2))
    predicted = languages.predict_language(documents.select("doc_id", "text"), model)
    return predicted.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    return near_copies.near_copy_groups(table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector whose id is divisible by 50 asks for its five nearest."""
    return pivot_index.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def score_document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of fold 2 of 7 are held out of learning."""
    return markov.score_texts(table(spark, folder, "documents"), fold(7) == 2)


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return part_codes.compress_vectors(table(spark, folder, "embeddings"))

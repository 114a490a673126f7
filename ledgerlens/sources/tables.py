"""Typed reads of the tables in a folder of Parquet exports (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import SCHEMAS, nullable_schema


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema. Columns are read as nullable so that dirty rows
    load and the integrity checks can report them; projections and filters reach the scan."""
    return spark.read.schema(nullable_schema(SCHEMAS[name])).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).accounts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

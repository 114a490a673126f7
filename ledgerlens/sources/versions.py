"""Tables published together as versions of one folder.

A version is written beside the earlier ones. Readers find the current version in the folder's list of versions, to which
publishing adds one small file as its last step. So a stop at any point leaves the earlier version whole and current, and
readers never see tables of different versions.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path

VERSIONS = "version long, folder string, applied_seq long"


def current_version(spark: SparkSession, root: str) -> Row | None:
    """The last published version: its number, folder and the highest request applied to it. None before the first."""
    try:
        return spark.read.schema(VERSIONS).parquet(f"{root}/versions").orderBy(F.desc("version")).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_version(spark: SparkSession, version: Row, name: str) -> DataFrame:
    return spark.read.parquet(f"{version.folder}/{name}")


def publish(root: str, tables: dict[str, DataFrame], applied_seq: int | None = None) -> dict[str, DataFrame]:
    """Write ``tables``, side by side, as the next version of ``root`` and make it current; returns them as written."""
    spark = next(iter(tables.values())).sparkSession
    before = current_version(spark, root)
    number = before.version + 1 if before else 1
    folder = f"{root}/data/{number}-{uuid.uuid4().hex[:12]}"
    write = inheritable_thread_target(spark)(lambda name: tables[name].write.parquet(f"{folder}/{name}"))
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(write, tables))
    spark.createDataFrame([(number, folder, applied_seq)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}") for name, table in tables.items()}


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a fresh scratch folder, for results that several steps need."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

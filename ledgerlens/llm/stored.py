"""Intermediate tables in the cluster's shared folder, so that a lost executor costs no earlier work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Writing job outputs as new tables under a fresh run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerflow.session import new_run_dir


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and read it back.

    Reading the written table back cuts the lineage, so later steps start
    from stored files and a lost executor never recomputes the whole chain.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_folder(spark: SparkSession, label: str) -> str:
    return new_run_dir(spark, label)

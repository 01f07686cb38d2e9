"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentibar.plans.storage import write_table
from sentibar.session import run_folder


def landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` (a Parquet file or folder of files) below ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back: later
    steps neither recompute it nor depend on the executors that made it."""
    return write_table(df, run_folder(df.sparkSession, job, "kept"))

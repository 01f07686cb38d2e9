"""Writing and reading the tables jobs produce.

Tables are Parquet folders.  Keyed tables are clustered by their leading
key and sorted within files, so readers filtering on a symbol skip most row
groups by min/max statistics.  Every write goes below a run folder (see
``sentibar.session.run_folder``); a table whose write finished carries
Spark's ``_SUCCESS`` marker, which resumable jobs use to skip finished work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it is absent)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table write at ``path`` committed (``_SUCCESS`` present)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_table(df: DataFrame, path: str, keys: Sequence[str] = (),
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier write of this run) and
    return the table read back, which also cuts the lineage."""
    out = df
    if keys:
        out = out.repartition(keys[0]).sortWithinPartitions(*keys)
    out.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)

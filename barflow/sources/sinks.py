"""Writers for reports, ledgers and logs.

Outputs are plain Parquet or JSON Lines folders under a caller-given path,
written through Spark's commit protocol, so any path Spark can write works
(local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_document(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per row; nulls are written rather than dropped."""
    df.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)


def append_json_lines(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("append").option("ignoreNullFields", "false").json(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def stored_or(spark: SparkSession, path: str, source: DataFrame) -> DataFrame:
    """The table that earlier runs left at ``path``, or ``source`` before the first one."""
    return spark.read.schema(source.schema).parquet(path) if path_exists(spark, path) else source


def add_rows(spark: SparkSession, path: str, source: DataFrame, rows: DataFrame) -> None:
    """Adds ``rows`` to the table at ``path``; the first run starts it with the rows of ``source``."""
    if path_exists(spark, path):
        write_parquet(rows, path, mode="append")
    else:
        write_parquet(source.unionByName(rows), path)

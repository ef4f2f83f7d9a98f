"""Declared schemas of the stored tables and a reader that applies them.

Every source is read with an explicit ``StructType``: nothing is inferred,
so a changed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CANDLE_SCHEMA = _schema(
    ("symbol", StringType()),
    ("timestamp", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("created_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "candles_1m": CANDLE_SCHEMA,
    "candles_15m": CANDLE_SCHEMA,
    "exchange_pages": _schema(
        ("page_id", LongType()),
        ("symbol", StringType()),
        ("market", StringType()),
        ("interval", StringType()),
        ("start_ms", LongType()),
        ("end_ms", LongType()),
        ("request_limit", IntegerType()),
        ("fetched_at", TimestampType()),
        ("http_status", IntegerType()),
        ("body", StringType()),
    ),
    "candle_payloads": _schema(
        ("payload_id", LongType()),
        ("symbol", StringType()),
        ("fetched_at", TimestampType()),
        ("body", StringType()),
    ),
    "bucket_map": _schema(("symbol", StringType()), ("bucket", StringType())),
    "risk_profile": _schema(
        ("profile", StringType()),
        ("bucket", StringType()),
        ("tp_pct", DoubleType()),
        ("sl_pct", DoubleType()),
    ),
    "model_scores": _schema(
        ("model_version", StringType()),
        ("symbol", StringType()),
        ("ts", TimestampType()),
        ("proba", DoubleType()),
    ),
    "model_registry": _schema(
        ("model_id", LongType()),
        ("tag", StringType()),
        ("version", StringType()),
        ("created_at", TimestampType()),
        ("bar_sec", IntegerType()),
        ("path", StringType()),
        ("metadata", StringType()),
    ),
    "backtest_reports": _schema(
        ("report_id", LongType()),
        ("model_id", LongType()),
        ("kind", StringType()),
        ("created_at", TimestampType()),
        ("body", StringType()),
    ),
    "performance_log": _schema(
        ("id", LongType()),
        ("timestamp", TimestampType()),
        ("model_version", StringType()),
        ("test_accuracy", DoubleType()),
        ("test_auc", DoubleType()),
        ("samples_evaluated", LongType()),
        ("feature_drift_score", DoubleType()),
        ("retrain_triggered", BooleanType()),
        ("notes", StringType()),
    ),
    "prob_snapshots": _schema(("file_name", StringType()), ("body", StringType())),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


BAR_FILE_SCHEMA = _schema(
    ("symbol", StringType()), ("ts", TimestampType()), ("open", DoubleType()), ("high", DoubleType()),
    ("low", DoubleType()), ("close", DoubleType()), ("volume", DoubleType()),
)


def read_symbol_files(spark: SparkSession, folder: str, schema: StructType = BAR_FILE_SCHEMA) -> DataFrame:
    """A folder of per-symbol Parquet files (``SYMBOL.parquet``) as one table.

    One multi-file scan, not a loop over files.  A file without a ``symbol``
    column (or with nulls in it) gets the symbol from its file name, minus
    the ``.parquet`` suffix.
    """
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.parquet)?$", 1)
    df = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(folder)
    return df.withColumn("symbol", F.coalesce(F.col("symbol"), stem)).select(*schema.fieldNames())


class Tables:
    """Lazy access to the stored tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

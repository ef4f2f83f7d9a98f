"""Small DataFrame helpers shared by the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of ``one_row`` (a global aggregate: exactly one row) to every row of ``df``.

    The single row is broadcast and matched through a constant key, so each
    row of ``df`` meets exactly that one row and nothing else moves.
    """
    key = "_one_row"
    single = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(single, key, "inner").drop(key)

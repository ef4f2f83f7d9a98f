"""Forward training label: does the next hour of bars return more than 0.5%?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.bars import BARS_300_SQL
from barflow.operators.features import horizons, lag_return, series
from barflow.operators.series import over_series


def label_column(bar_sec: int = 300, threshold: float = 0.005):
    """``target`` over chunked rows that already carry ``ret_1h``."""
    n1h = horizons(bar_sec)["n1h"]
    return F.lead("ret_1h", n1h).over(series()) > F.lit(threshold)


def forward_label(bars: DataFrame, bar_sec: int = 300, threshold: float = 0.005) -> DataFrame:
    """Adds ``target``: the ``ret_1h`` of the row ``n1h`` rows later exceeds ``threshold``.

    The last ``n1h`` rows of every symbol have no such row and get null.
    Chunks carry ``n1h`` following rows (and ``n1h`` earlier ones when
    ``ret_1h`` must be derived first).
    """
    n1h = horizons(bar_sec)["n1h"]
    has_ret = "ret_1h" in bars.columns

    def build(df: DataFrame) -> DataFrame:
        df = df if has_ret else df.withColumn("ret_1h", lag_return(n1h))
        return df.withColumn("target", label_column(bar_sec, threshold))

    return over_series(bars, build, before=0 if has_ret else n1h, after=n1h, bar_sec=bar_sec)


# Reference SQL (DuckDB): forward label of 300-second bars (n1h = 12 rows).
FORWARD_LABEL_300_SQL = f"""
SELECT symbol, ts, lead(ret_1h, 12) OVER (PARTITION BY symbol ORDER BY ts) > 0.005 AS target
FROM (SELECT *, close / nullif(lag(close, 12) OVER (PARTITION BY symbol ORDER BY ts), 0) - 1 AS ret_1h
      FROM ({BARS_300_SQL}) b) r
"""

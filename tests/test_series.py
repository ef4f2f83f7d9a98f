"""Chunked series: results must not depend on where a symbol's series is cut."""

import pytest
from pyspark.sql import functions as F

from barflow.operators import features as feat
from barflow.operators import series
from barflow.operators.bars import BARS_300_SQL, bars_from_raw
from barflow.operators.labels import FORWARD_LABEL_300_SQL, forward_label
from barflow.plans.signals import trailing_bars
from barflow.sources.tables import Tables
from tests.compare import assert_same


@pytest.fixture
def small_chunks(monkeypatch):
    """Chunks far shorter than the series and than the longest lookback."""
    monkeypatch.setattr(series, "CHUNK_ROWS", 7)


@pytest.fixture(scope="module")
def bars(spark, sf001):
    return bars_from_raw(Tables(spark, sf001).candles_1m, 300)


def test_positions_are_dense_per_symbol(spark, bars, duck):
    got = series.number_series(bars).select("symbol", "ts", "pos", "series_rows")
    sql = f"""SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS pos,
                     count(*) OVER (PARTITION BY symbol) AS series_rows FROM ({BARS_300_SQL}) b"""
    assert assert_same(got, duck, sql, key=["symbol", "ts"]) > 0


def test_chunks_hold_each_row_once_as_core(spark, bars, small_chunks):
    c = series.chunked(bars, before=3, after=2)
    core = c.where("_core")
    assert core.count() == bars.count()
    assert core.select("symbol", "ts").distinct().count() == bars.count()
    assert core.groupBy("symbol", "_chunk").count().where(F.col("count") > 7).count() == 0
    # each chunk carries exactly the 3 rows before its first row and the 2 rows after its last row
    spans = core.groupBy("symbol", "_chunk").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"),
                                                 F.first("series_rows").alias("n"))
    halo = c.where(~F.col("_core")).join(spans, ["symbol", "_chunk"])
    assert halo.where(~(((F.col("pos") >= F.col("lo") - 3) & (F.col("pos") < F.col("lo")))
                        | ((F.col("pos") > F.col("hi")) & (F.col("pos") <= F.col("hi") + 2)))).count() == 0
    want = spans.select(F.least(F.col("lo"), F.lit(3)) + F.least(F.col("n") - 1 - F.col("hi"), F.lit(2)))
    assert halo.count() == want.agg(F.sum(want.columns[0])).first()[0]


def test_features_with_small_chunks_match_sql(spark, bars, duck, small_chunks):
    got = feat.build_features(bars, 300)
    assert assert_same(got, duck, feat.FEATURES_300_SQL, key=["symbol", "ts"], tol=1e-7) > 0


def test_single_features_with_small_chunks_match_sql(spark, bars, duck, small_chunks):
    got = feat.rsi14(feat.rolling_volatility(bars, 300), 300).select("symbol", "ts", "volatility_1h", "volatility_4h", "rsi14")
    sql = f"SELECT symbol, ts, volatility_1h, volatility_4h, rsi14 FROM ({feat.FEATURES_300_SQL}) f"
    assert assert_same(got, duck, sql, key=["symbol", "ts"], tol=1e-7) > 0
    got = feat.lagged_returns(bars, 300)
    assert assert_same(got.select("symbol", "ts", *feat.FEATURE_NAMES[:4]), duck, feat.LAGGED_RETURNS_SQL,
                       key=["symbol", "ts"], tol=1e-7) > 0


def test_labels_with_small_chunks_match_sql(spark, bars, duck, small_chunks):
    got = forward_label(bars, 300).select("symbol", "ts", "target")
    assert assert_same(got, duck, FORWARD_LABEL_300_SQL, key=["symbol", "ts"]) > 0
    both = feat.labelled_features(bars, 300).select("symbol", "ts", "target")
    assert assert_same(both, duck, FORWARD_LABEL_300_SQL, key=["symbol", "ts"]) > 0


def test_trailing_bars_keep_the_last_rows(spark, bars, duck):
    got = trailing_bars(bars, 5).select("symbol", "ts")
    sql = f"SELECT symbol, ts FROM ({BARS_300_SQL}) b QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 5"
    assert assert_same(got, duck, sql, key=["symbol", "ts"]) > 0

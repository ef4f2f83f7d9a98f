import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.operators import quality, universe
from barflow.operators.features import build_features
from barflow.plans import signals as sg
from barflow.plans.common import candle_bars
from barflow.sources.candles import VALIDATE_CANDLES_SQL, validate_candles
from barflow.sources.tables import Tables
from tests.compare import assert_same


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


@pytest.fixture(scope="module")
def run(tables):
    return sg.SignalRun(tables)


def test_feed_status(run, duck):
    assert assert_same(run.status, duck, sg.FEED_STATUS_SQL, key=["symbol"]) > 0


def test_daily_signals(run, duck):
    assert_same(run.signals(), duck, sg.DAILY_SIGNALS_SQL, key=["symbol"])


def test_signal_diagnostics(run, duck):
    assert assert_same(run.diagnostics(), duck, sg.SIGNAL_DIAGNOSTICS_SQL) == 1


def test_top_percentile_live(tables, duck):
    assert_same(sg.top_percentile_live(tables), duck, sg.TOP_PERCENTILE_LIVE_SQL, key=["symbol"])


def test_bracket_prices(tables, duck):
    assert assert_same(sg.bracket_prices(tables), duck, sg.BRACKET_PRICES_SQL, key=["symbol", "ts"]) > 0


def test_latest_bar(tables, duck):
    got = sg.latest_bar(build_features(candle_bars(tables)))
    assert assert_same(got, duck, sg.LATEST_BAR_SQL, key=["symbol"], tol=1e-7) > 0


def test_missing_symbols(tables, duck):
    assert_same(universe.missing_symbols(tables.bucket_map, tables.candles_1m), duck, universe.MISSING_SYMBOLS_SQL, key=["symbol"])


def test_symbol_extent(tables, duck):
    got = universe.symbol_extent(tables.candles_1m, tables.bucket_map)
    assert assert_same(got, duck, universe.SYMBOL_EXTENT_SQL, key=["symbol"]) > 0


def test_table_profile(tables, duck):
    assert assert_same(quality.table_profile(tables.candles_1m), duck, quality.TABLE_PROFILE_SQL) == 1


def test_coverage_audit(tables, duck):
    assert assert_same(quality.coverage_audit(tables.candles_1m), duck, quality.COVERAGE_AUDIT_SQL, key=["symbol"]) > 1


def test_validate_candles(tables, duck):
    assert assert_same(validate_candles(tables.candles_1m), duck, VALIDATE_CANDLES_SQL) > 0


def test_filter_universe_rejects_empty(tables):
    assert universe.filter_universe(tables.bucket_map).count() > 0
    with pytest.raises(universe.EmptyUniverseError):
        universe.filter_universe(tables.bucket_map, ["no-such-bucket"])


def test_feed_status_thresholds(spark):
    now = dt.datetime(2025, 1, 10, 12, 0, 0)
    rows = []
    for sym, n, age in [("SHORT", 100, dt.timedelta(0)), ("OK", 101, dt.timedelta(hours=3)),
                        ("STALE", 101, dt.timedelta(hours=3, seconds=1))]:
        last = now - age
        rows += [(sym, last - dt.timedelta(minutes=5 * i), 1.0, 1.0, 1.0, 1.0, 1.0) for i in range(n)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume double")
    uni = spark.createDataFrame([(s, "low") for s in ["NONE", "SHORT", "OK", "STALE"]], "symbol string, bucket string")
    got = {r.symbol: r.status for r in universe.feed_status(bars, uni, F.lit(now)).collect()}
    assert got == {"NONE": "missing", "SHORT": "short", "OK": "ok", "STALE": "stale"}


def test_saved_signal_prices(spark):
    # a single high-bucket entry at 0.01747 with the standard 6% / 1.5% levels
    rows = spark.createDataFrame([("XUSDT", "high", 0.01747)], "symbol string, bucket string, close double")
    levels = spark.createDataFrame([("high", 6.0, 1.5)], "bucket string, tp_pct double, sl_pct double")
    r = sg.attach_brackets(rows, levels).first()
    assert r.tp_price == pytest.approx(0.0185182) and r.sl_price == pytest.approx(0.01720795)

"""Checks of stored history and live models, against SQL and on small invented rows."""

import datetime as dt

import pytest

from barflow import jobs
from barflow.plans import history_checks, live_checks
from tests.compare import assert_same


@pytest.mark.parametrize(("job", "sql", "key"), [
    (jobs.bars_15m_check, history_checks.DISAGREEING_BARS_SQL, ["symbol", "ts"]),
    (jobs.candle_gaps, history_checks.CANDLE_GAPS_SQL, ["symbol", "gap_start"]),
    (jobs.prediction_outcomes, live_checks.PREDICTION_OUTCOMES_SQL, ["snapshot_ts", "symbol"]),
    (jobs.feature_drift, live_checks.FEATURE_DRIFT_SQL, ["feature"]),
])
def test_matches_sql(spark, sf001, duck, job, sql, key):
    assert assert_same(job(spark, sf001), duck, sql, key=key, tol=1e-7) > 0


def test_gap_between_minutes(spark):
    minute = 60_000
    candles = spark.createDataFrame([("X", m * minute) for m in (0, 1, 1, 5)], "symbol string, timestamp long")
    body = '[[120000, "1"], [120000, "1"], [240000, "1"], [300000, "1"], [180001, "1"]]'
    pages = spark.createDataFrame(
        [(1, "X", "spot", "1m", None, 200, body), (2, "X", "futures", "1m", None, 200, '[[180000, "1"]]')],
        "page_id long, symbol string, market string, interval string, fetched_at timestamp, http_status int, body string")
    gap, = history_checks.candle_gaps(candles, pages).selectExpr(
        "symbol", "unix_millis(gap_start)", "unix_millis(gap_end)", "missing", "recoverable").collect()
    assert tuple(gap) == ("X", 2 * minute, 4 * minute, 3, 2)


def test_distance_is_one_when_all_recent_values_are_higher(spark):
    names = live_checks.FEATURE_NAMES
    day = dt.datetime(2025, 1, 1)
    rows = [(day + dt.timedelta(days=i), *[float(i)] * len(names)) for i in range(20)]
    features = spark.createDataFrame(rows, "ts timestamp, " + ", ".join(f"{n} double" for n in names))
    latest = features.selectExpr("max(ts) as latest_ts")
    found = live_checks.feature_drift(features, latest).collect()
    assert {(r["baseline_rows"], r["recent_rows"], r["ks"]) for r in found} == {(12, 8, 1.0)}
    empty = live_checks.feature_drift(features.limit(0), latest).collect()
    assert sorted(r["feature"] for r in empty) == sorted(names)
    assert {(r["baseline_rows"], r["recent_mean"], r["ks"]) for r in empty} == {(0, None, None)}

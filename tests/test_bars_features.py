from pyspark.sql import functions as F

from barflow.operators import features as feat
from barflow.operators.bars import BARS_300_SQL, bars_from_raw, resample_ohlcv
from barflow.operators.labels import FORWARD_LABEL_300_SQL, forward_label
from barflow.sources.candles import LATEST_CANDLES_SQL, latest_candles
from barflow.sources.tables import Tables
from tests.compare import assert_same


def test_latest_candles_match_sql(spark, sf001, duck):
    got = latest_candles(Tables(spark, sf001).candles_1m)
    assert assert_same(got, duck, LATEST_CANDLES_SQL, key=["symbol", "timestamp"]) > 0


def test_bars_match_sql(spark, sf001, duck):
    got = bars_from_raw(Tables(spark, sf001).candles_1m, 300)
    assert assert_same(got, duck, BARS_300_SQL, key=["symbol", "ts"]) > 0


def test_features_match_sql(spark, sf001, duck):
    bars = bars_from_raw(Tables(spark, sf001).candles_1m, 300)
    got = feat.build_features(bars, 300)
    assert assert_same(got, duck, feat.FEATURES_300_SQL, key=["symbol", "ts"], tol=1e-7) > 0


def test_label_matches_sql(spark, sf001, duck):
    bars = bars_from_raw(Tables(spark, sf001).candles_1m, 300)
    got = forward_label(bars, 300).select("symbol", "ts", "target")
    assert assert_same(got, duck, FORWARD_LABEL_300_SQL, key=["symbol", "ts"]) > 0


def test_resample_example_ignores_order(spark):
    # 00:00 and 00:04 fall in the first 300 s bar, 00:05 starts the next one
    rows = [
        ("X", 240_000, 11.0, 15.0, 10.0, 14.0, 2.0),
        ("X", 300_000, 14.0, 14.0, 14.0, 14.0, 1.0),
        ("X", 0, 10.0, 12.0, 9.0, 11.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "symbol string, timestamp long, open double, high double, low double, close double, volume double")
    out = resample_ohlcv(df.repartition(3), 300).orderBy("ts").collect()
    assert len(out) == 2
    first = out[0]
    assert (first.open, first.high, first.low, first.close, first.volume) == (10.0, 15.0, 9.0, 14.0, 3.0)


def test_flat_day_null_counts(spark):
    import datetime as dt

    start = dt.datetime(2025, 1, 1)
    rows = [("FLAT", start + dt.timedelta(minutes=5 * i), 1.0, 1.01, 0.99, 1.0, 100.0) for i in range(288)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, open double, high double, low double, close double, volume double")
    out = feat.build_features(bars, 300)
    nulls = out.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in
                        ["ret_5m", "ret_1h", "ret_4h", "ret_24h", "vol_spike", "volatility_1h", "volatility_4h",
                         "hl_spread", "bar_return", "sma_distance", "rsi14"]]).first().asDict()
    assert nulls == {"ret_5m": 1, "ret_1h": 12, "ret_4h": 48, "ret_24h": 288, "vol_spike": 11,
                     "volatility_1h": 12, "volatility_4h": 48, "hl_spread": 0, "bar_return": 0,
                     "sma_distance": 13, "rsi14": 13}
    vals = out.where(F.col("rsi14").isNotNull()).agg(F.max(F.abs("rsi14")), F.max(F.abs(F.col("vol_spike") - 1))).first()
    assert vals[0] == 0.0 and vals[1] == 0.0


def test_label_example(spark):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1)
    # one-row horizon at 3600 s bars: closes 100, 101, 101.2
    bars = spark.createDataFrame(
        [("S", t0 + dt.timedelta(hours=i), c, c, c, c, 1.0) for i, c in enumerate([99.0, 100.0, 101.0, 101.2])],
        "symbol string, ts timestamp, open double, high double, low double, close double, volume double",
    )
    got = [r.target for r in forward_label(bars, 3600).orderBy("ts").collect()]
    # rows 1..3 have the closes 100, 101, 101.2: labels true, false, null
    assert got[1:] == [True, False, None]

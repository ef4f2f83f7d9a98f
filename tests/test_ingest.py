import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barflow.operators.minute_sets import without_stored_keys
from barflow.operators.quality import COVERAGE_AUDIT_SQL, audit_extents
from barflow.operators.universe import SYMBOL_EXTENT_SQL, classify_feeds, universe_extents
from barflow.plans import ingest
from barflow.plans.day_summaries import ensure_days, read_days, stored_extents, stored_feeds
from barflow.plans.signals import FEED_STATUS_SQL, default_now
from barflow.sources.candles import CANDLE_COLUMNS
from barflow.sources.tables import CANDLE_SCHEMA, Tables
from tests.compare import assert_same


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_upsert_matches_sql_and_is_idempotent(spark, t, duck, tmp_path):
    store = str(tmp_path / "store")
    ingest.upsert_candles(spark, store, t.candles_1m, str(tmp_path / "q"))
    first = ingest.read_store(spark, store).select(*CANDLE_COLUMNS)
    assert assert_same(first, duck, ingest.UPSERT_CANDLES_SQL, key=["symbol", "timestamp"]) > 0
    ingest.upsert_candles(spark, store, t.candles_1m)
    again = ingest.read_store(spark, store).select(*CANDLE_COLUMNS)
    assert assert_same(again, duck, ingest.UPSERT_CANDLES_SQL, key=["symbol", "timestamp"]) > 0


def test_summary_kept_by_upserts_equals_a_full_scan(spark, t, duck, tmp_path):
    """Candles arrive in three lots, some of them late or again; the first lot's store had no summary yet."""
    store, days_path = str(tmp_path / "store"), str(tmp_path / "days")
    lot = F.pmod(F.xxhash64("symbol", "timestamp", "created_at"), F.lit(3))
    ingest.upsert_candles(spark, store, t.candles_1m.where(lot == 0))
    ensure_days(ingest.read_store(spark, store), days_path)
    for part in (1, 2, 0):
        ingest.upsert_candles(spark, store, t.candles_1m.where(lot == part), days_path=days_path)
    days = read_days(spark, days_path)
    assert assert_same(universe_extents(stored_extents(days), t.bucket_map), duck, SYMBOL_EXTENT_SQL, key=["symbol"]) > 0
    assert assert_same(audit_extents(stored_extents(days)), duck, COVERAGE_AUDIT_SQL, key=["symbol"]) > 0
    assert assert_same(classify_feeds(stored_feeds(days), t.bucket_map, default_now(t)), duck, FEED_STATUS_SQL, key=["symbol"]) > 0


def test_upsert_rewrites_only_touched_dates(spark, tmp_path):
    store = str(tmp_path / "store")
    day = 86_400_000
    base = [("A", 0, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2025, 1, 1)), ("A", day, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2025, 1, 2))]
    ingest.upsert_candles(spark, store, spark.createDataFrame(base, CANDLE_SCHEMA))
    late = [("A", day, 3.0, 3.0, 3.0, 3.0, 1.0, dt.datetime(2025, 1, 3))]
    touched = ingest.upsert_candles(spark, store, spark.createDataFrame(late, CANDLE_SCHEMA)).collect()
    assert [r.date for r in touched] == [dt.date(1970, 1, 2)]
    rows = {r.timestamp: r.close for r in ingest.read_store(spark, store).collect()}
    assert rows == {0: 1.0, day: 3.0}


def test_first_wins_versus_last_wins(spark):
    # a stored close of 1, then the same key arrives with 2 and later with 3
    stored = spark.createDataFrame([("K", 0, 1.0, 1.0, 1.0, 1.0, 1.0, dt.datetime(2025, 1, 1))], CANDLE_SCHEMA)
    arriving = spark.createDataFrame(
        [("K", 0, 2.0, 2.0, 2.0, 2.0, 1.0, dt.datetime(2025, 1, 2)), ("K", 0, 3.0, 3.0, 3.0, 3.0, 1.0, dt.datetime(2025, 1, 3))],
        CANDLE_SCHEMA,
    )
    assert without_stored_keys(arriving, stored).count() == 0
    from barflow.sources.candles import latest_candles

    assert latest_candles(stored.unionByName(arriving)).first().close == 3.0


def test_insert_ignore_matches_sql_and_reruns_empty(spark, sf001, duck, tmp_path):
    out = str(tmp_path / "backfill")
    got = ingest.run_ingest_insert_ignore(spark, sf001, out)
    assert_same(got, duck, ingest.INGEST_INSERT_IGNORE_SQL, key=["symbol", "timestamp"])
    assert ingest.run_ingest_insert_ignore(spark, sf001, out).count() == 0


def test_ingest_summary(t, duck):
    assert assert_same(ingest.ingest_summary(t.exchange_pages), duck, ingest.INGEST_SUMMARY_SQL, key=["symbol", "market", "interval"]) > 0


def test_backfill_ranges(t, duck):
    got = ingest.backfill_ranges(t)
    assert assert_same(got, duck, ingest.BACKFILL_RANGES_SQL, key=["symbol", "range_no"]) > 0
    assert got.where(F.col("range_end") <= F.col("range_start")).count() == 0


def test_stored_minutes_are_known_exactly(spark):
    """Keys made up around the edges of spans, before 1970, off the minute, repeated and null, against plain sets."""
    rnd = random.Random(8)
    minutes = [m for edge in (0, 32_768, 65_536, -32_768, 29_000_000) for m in range(edge - 20, edge + 20)]
    def keys(count):
        return [(rnd.choice(["A", "B", "C"]), rnd.choice(minutes) * 60_000 + rnd.choice([0, 0, 0, 7])) for _ in range(count)]
    stored, asked = keys(400), [*keys(400), (None, 0), ("A", None)]
    schema = "symbol string, timestamp long"
    left = without_stored_keys(spark.createDataFrame(asked, schema), spark.createDataFrame(stored, schema))
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(str(k) for k in asked if k not in set(stored))
    assert without_stored_keys(spark.createDataFrame([], schema), spark.createDataFrame(stored, schema)).count() == 0

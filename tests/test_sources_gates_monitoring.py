import pytest
from pyspark.sql import functions as F

from barflow.plans import monitoring, registry as reg
from barflow.sources import exchange as ex
from barflow.sources import registry as rg
from barflow.sources.tables import Tables
from tests.compare import assert_same

SCAN_COLS = ["report_id", "position", "model_id", "kind", "percentile", "trades", "avg_pct", "win_rate"]


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_decode_klines(t, duck):
    assert assert_same(ex.decode_klines(t.exchange_pages), duck, ex.DECODE_KLINES_SQL, key=["page_id", "open_time"]) > 0


def test_decode_candle_payloads(t, duck):
    got = ex.decode_candle_payloads(t.candle_payloads)
    assert assert_same(got, duck, ex.DECODE_CANDLE_PAYLOADS_SQL, key=["payload_id", "ts"]) > 0


def test_normalize_epoch(t, duck):
    assert assert_same(ex.payload_epochs(t.candle_payloads), duck, ex.NORMALIZE_EPOCH_SQL, key=["payload_id", "position"]) > 0


def test_scan_model_metadata(t, duck):
    assert assert_same(rg.scan_model_metadata(t.model_registry), duck, rg.SCAN_MODEL_METADATA_SQL, key=["model_id"]) > 0


def test_probability_snapshots(t, duck):
    assert assert_same(rg.probability_snapshots(t.prob_snapshots), duck, rg.PROBABILITY_SNAPSHOTS_SQL, key=["snapshot_ts", "symbol"]) > 0


@pytest.mark.parametrize("fn, sql, key", [
    (lambda t: reg.latest_model_version(t.model_registry), reg.LATEST_MODEL_VERSION_SQL, ["tag"]),
    (lambda t: reg.version_retention(t.model_registry), reg.VERSION_RETENTION_SQL, ["model_id"]),
    (lambda t: reg.cv_summary(t.model_registry), reg.CV_SUMMARY_SQL, ["model_id"]),
    (lambda t: monitoring.drift_scores(t.performance_log, t.model_registry), monitoring.DRIFT_SCORES_SQL, ["id"]),
    (lambda t: monitoring.drift_alerts(t.performance_log, t.model_registry), monitoring.DRIFT_ALERTS_SQL, ["id"]),
    (lambda t: monitoring.retrain_decision(t.performance_log, t.model_registry), monitoring.RETRAIN_DECISION_SQL, ["id"]),
    (lambda t: monitoring.performance_history(t.performance_log), monitoring.PERFORMANCE_HISTORY_SQL, ["id"]),
])
def test_report_and_registry_queries(t, duck, fn, sql, key):
    assert assert_same(fn(t), duck, sql, key=key) > 0


def _reports(spark, rows):
    return spark.createDataFrame(rows, "report_id long, model_id long, kind string, created_at timestamp, body string")


@pytest.mark.parametrize("acc, auc, base, alerts, decision", [
    (0.84, 0.80, 0.785, ["LOW_ACCURACY", "ACCURACY_DRIFT"], "emergency"),
    (0.90, 0.76, 0.82, ["AUC_DRIFT"], "drift_hotfix"),
    (0.96, 0.86, 0.785, ["ACCURACY_DRIFT", "AUC_DRIFT"], "none"),
])
def test_alerts_and_decisions(spark, acc, auc, base, alerts, decision):
    df = spark.createDataFrame([(acc, auc, base)], "acc double, auc double, base double")
    drift_acc = F.abs(F.col("acc") - 0.9)
    drift_auc = F.abs(F.col("auc") - F.col("base"))
    dec, _ = monitoring.decision(F.col("acc"), F.col("auc"), F.col("base"))
    row = df.select(monitoring.alert_codes(F.col("acc"), F.col("auc"), drift_acc, drift_auc).alias("a"), dec.alias("d")).first()
    assert (row.a, row.d) == (alerts, decision)


def test_cv_summary_example(spark):
    meta = '{"cross_validation": {"all_scores": [0.9, 0.9, 0.9, 0.9, 0.9], "all_auc": [0.789812, 0.804178, 0.749893, 0.742453, 0.836291]}}'
    registry = spark.createDataFrame([(1, None, "v", None, 300, "p", meta)], "model_id long, tag string, version string, created_at timestamp, bar_sec int, path string, metadata string")
    r = reg.cv_summary(registry).first()
    assert round(r.mean_auc, 6) == 0.784525 and round(r.std_auc, 6) == 0.034823 and r.folds == 5


def test_symbol_files_take_the_symbol_from_the_name_when_missing(spark, tmp_path):
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    from barflow.sources.tables import read_symbol_files

    ts = pd.to_datetime(["2025-01-01 00:00", "2025-01-01 00:05"]).astype("datetime64[us]")
    bars = {"ts": ts, "open": [1.0, 2.0], "high": [1.5, 2.5], "low": [0.5, 1.5], "close": [1.2, 2.2], "volume": [10.0, None]}
    # one file without a symbol column, one whose column disagrees with its name, one with a null symbol
    pq.write_table(pa.table(bars), tmp_path / "AAAUSDT.parquet")
    pq.write_table(pa.table({"symbol": ["BBBUSDT", "BBBUSDT"], **bars}), tmp_path / "other_name.parquet")
    pq.write_table(pa.table({"symbol": pa.array([None, None], pa.string()), **bars}), tmp_path / "CCCUSDT.parquet")
    got = read_symbol_files(spark, str(tmp_path))
    assert got.columns == ["symbol", "ts", "open", "high", "low", "close", "volume"]
    counts = {r["symbol"]: r["count"] for r in got.groupBy("symbol").count().collect()}
    assert counts == {"AAAUSDT": 2, "BBBUSDT": 2, "CCCUSDT": 2}
    assert got.where(F.col("volume").isNull()).count() == 3


def test_text_after_a_document_makes_it_unparsable(spark):
    # Bodies made up for the test: only the first of each list is one whole JSON document.
    page = '[[1735689600000, "1", "2", "0.5", "1.5", "10"]]'
    bodies = [f" {page}\n", f"{page} text", f"{page}{page}", f"{page}]", f"{page}}}", page[:-1], "[null]", "{}", "", None]
    pages = spark.createDataFrame([(i, "AUSDT", "spot", "1m", 200, b, None) for i, b in enumerate(bodies)],
                                  "page_id long, symbol string, market string, interval string, http_status int, body string, fetched_at timestamp")
    assert [(r["page_id"], r["close"]) for r in ex.decode_klines(pages).collect()] == [(0, 1.5)]
    assert {r["page_id"] for r in ex.quarantined_pages(pages).collect()} == set(range(1, len(bodies)))

    payload = '{"count": 1, "candles": [{"ts": 1, "open": 1, "high": 1, "low": 1, "close": 1, "vol": 1}]}'
    payloads = spark.createDataFrame([(i, "AUSDT", b) for i, b in enumerate([payload, f"{payload} x", payload * 2, f"[{payload}]"])],
                                     "payload_id long, symbol string, body string")
    assert [r["payload_id"] for r in ex.decode_candle_payloads(payloads).collect()] == [0]

    names = [f"probs_2025010{i}T000000Z.json" for i in (1, 2, 3)]
    snapshots = spark.createDataFrame(list(zip(names, ['{"A": 0.5}', '{"A": 0.5} x', '{"A": 0.5}{}'], strict=True)), "file_name string, body string")
    assert [(r["symbol"], r["is_latest"]) for r in rg.probability_snapshots(snapshots).collect()] == [("A", True)]

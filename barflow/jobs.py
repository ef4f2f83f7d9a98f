"""Runnable jobs: each takes a session and the folder of stored tables.

These are the entry points a scheduler or notebook calls.  Each reads the
stored tables it needs, runs one plan and returns the result as a DataFrame.
``settings`` are the keyword arguments of that plan, with its defaults.  Jobs
whose result is a deliverable (reports, ledgers, stores, logs) also write it
under the session's shared work folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import features as feat
from barflow.operators import quality, universe
from barflow.operators.labels import forward_label as label_bars
from barflow.plans import backtest as bt
from barflow.plans import datasets as ds
from barflow.plans import evaluation as ev
from barflow.plans import gates, history_checks, ingest, live_checks, monitoring
from barflow.plans import registry as reg
from barflow.plans import signals as sg
from barflow.plans.common import candle_bars
from barflow.session import new_work_path
from barflow.sources import exchange
from barflow.sources import registry as rg
from barflow.sources.candles import validate_candles as candle_reasons
from barflow.sources.sinks import write_parquet
from barflow.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# Backtest -------------------------------------------------------------------

def backtest_report(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return bt.run_backtest_report(spark, data_dir, **settings)


def trade_ledger(spark: SparkSession, data_dir: str, version: str | None = None, **settings) -> DataFrame:
    return bt.trade_ledger(bt.BacktestInputs(_t(spark, data_dir), version), **settings)


def live_replay(spark: SparkSession, data_dir: str, version: str | None = None, ledger_path: str | None = None) -> DataFrame:
    """Daily results of the live signal rule replayed over the whole history."""
    return bt.live_replay(bt.BacktestInputs(_t(spark, data_dir), version), ledger_path or new_work_path(spark, "live-replay"))


def barrier_outcomes(spark: SparkSession, data_dir: str, version: str | None = None, **settings) -> DataFrame:
    return bt.entry_outcomes(bt.BacktestInputs(_t(spark, data_dir), version), **settings)


def non_overlapping_trades(spark: SparkSession, data_dir: str, version: str | None = None, **settings) -> DataFrame:
    from barflow.operators.outcomes import HORIZON_BARS
    from barflow.operators.outcomes import non_overlapping_trades as chain

    outcomes = bt.entry_outcomes(bt.BacktestInputs(_t(spark, data_dir), version), **settings)
    return chain(outcomes, max_span=HORIZON_BARS).select("symbol", "seq", "entry_ts", "exit_ts", "reason", "net_pct")


def top_percentile_daily(spark: SparkSession, data_dir: str, version: str | None = None, **settings) -> DataFrame:
    return bt.top_percentile_daily(bt.BacktestInputs(_t(spark, data_dir), version), **settings)


def percentile_sweep(spark: SparkSession, data_dir: str, version: str | None = None, **settings) -> DataFrame:
    return bt.percentile_sweep(bt.BacktestInputs(_t(spark, data_dir), version), **settings)


def distinct_selected_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.distinct_selected_symbols(bt.BacktestInputs(_t(spark, data_dir)))


def trade_stats_by_symbol(spark: SparkSession, data_dir: str, version: str | None = None, **settings) -> DataFrame:
    return bt.symbol_trade_stats(bt.BacktestInputs(_t(spark, data_dir), version), **settings)


def trade_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return bt.trade_stats_rollup_standard(bt.BacktestInputs(_t(spark, data_dir)))


# Bars and features -----------------------------------------------------------

def resample_ohlcv(spark: SparkSession, data_dir: str, bar_sec: int = 300) -> DataFrame:
    return candle_bars(_t(spark, data_dir), bar_sec)


def _features(spark: SparkSession, data_dir: str, bar_sec: int = 300) -> DataFrame:
    return feat.build_features(candle_bars(_t(spark, data_dir), bar_sec), bar_sec)


def build_features(spark: SparkSession, data_dir: str, bar_sec: int = 300) -> DataFrame:
    return _features(spark, data_dir, bar_sec)


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.lagged_returns(candle_bars(_t(spark, data_dir))).select("symbol", "ts", "ret_5m", "ret_1h", "ret_4h", "ret_24h")


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.volume_spike(candle_bars(_t(spark, data_dir))).select("symbol", "ts", "vol_spike")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rolling_volatility(candle_bars(_t(spark, data_dir))).select("symbol", "ts", "volatility_1h", "volatility_4h")


def sma_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.sma_distance(candle_bars(_t(spark, data_dir))).select("symbol", "ts", "sma_distance")


def rsi14(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rsi14(candle_bars(_t(spark, data_dir))).select("symbol", "ts", "rsi14")


def price_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.price_structure(candle_bars(_t(spark, data_dir))).select("symbol", "ts", "hl_spread", "bar_return")


def forward_label(spark: SparkSession, data_dir: str, bar_sec: int = 300, threshold: float = 0.005) -> DataFrame:
    return label_bars(candle_bars(_t(spark, data_dir), bar_sec), bar_sec, threshold).select("symbol", "ts", "target")


def latest_bar(spark: SparkSession, data_dir: str, bar_sec: int = 300) -> DataFrame:
    return sg.latest_bar(_features(spark, data_dir, bar_sec))


# Training sets ------------------------------------------------------------------

def dataset_profile(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return ds.dataset_profile(ds.LabelledRows(_t(spark, data_dir), **settings))


def holdout_split(spark: SparkSession, data_dir: str, frac: float = 0.8, **settings) -> DataFrame:
    return ds.holdout_split(ds.LabelledRows(_t(spark, data_dir), **settings).keys(), frac)


def walk_forward_folds(spark: SparkSession, data_dir: str, k: int = 5, **settings) -> DataFrame:
    return ds.walk_forward_folds(ds.LabelledRows(_t(spark, data_dir), **settings).keys(), k).select("fold", "symbol", "ts", "role")


def split_by_date(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return ds.split_by_date(_t(spark, data_dir), **settings).select("symbol", "ts", "split")


def write_holdout(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return ds.write_holdout(spark, _t(spark, data_dir), **settings)


def semi_join_training_universe(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return ds.semi_join_training_universe(_t(spark, data_dir), **settings)


# Sources and ingest ---------------------------------------------------------------

def decode_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded kline rows; failed or unparsable pages go to a quarantine table."""
    pages = _t(spark, data_dir).exchange_pages
    write_parquet(exchange.quarantined_pages(pages), new_work_path(spark, "kline-quarantine"))
    return exchange.decode_klines(pages)


def decode_candle_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.decode_candle_payloads(_t(spark, data_dir).candle_payloads)


def normalize_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return exchange.payload_epochs(_t(spark, data_dir).candle_payloads)


def ingest_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.run_ingest_insert_ignore(spark, data_dir)


def upsert_candles(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return ingest.run_upsert_candles(spark, data_dir, **settings)


def validate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with its reason; rejected rows are also written to a quarantine table."""
    checked = candle_reasons(_t(spark, data_dir).candles_1m)
    write_parquet(checked.where(F.col("reason").isNotNull()), new_work_path(spark, "candle-quarantine"))
    return checked


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_summary(_t(spark, data_dir).exchange_pages)


def backfill_ranges(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return ingest.backfill_ranges(_t(spark, data_dir), **settings)


def symbol_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return universe.symbol_extent(t.candles_1m, t.bucket_map)


def coverage_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Coverage audit; the report is written once and returned as read back."""
    path = new_work_path(spark, "coverage-audit")
    write_parquet(quality.coverage_audit(_t(spark, data_dir).candles_1m, **settings), path)
    return spark.read.parquet(path)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_profile(_t(spark, data_dir).candles_1m)


def filter_universe(spark: SparkSession, data_dir: str, chosen="all") -> DataFrame:
    return universe.filter_universe(_t(spark, data_dir).bucket_map, chosen)


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return universe.missing_symbols(t.bucket_map, t.candles_1m)


# Live signals ------------------------------------------------------------------------

def daily_signals(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return sg.run_daily_signals(spark, data_dir, **settings)


def feed_status(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return sg.SignalRun(_t(spark, data_dir), **settings).status


def signal_diagnostics(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return sg.SignalRun(_t(spark, data_dir), **settings).diagnostics()


def top_percentile_live(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return sg.top_percentile_live(_t(spark, data_dir), **settings)


def bracket_prices(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return sg.bracket_prices(_t(spark, data_dir), **settings)


def probability_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.probability_snapshots(_t(spark, data_dir).prob_snapshots)


# Registry, reports and gates ---------------------------------------------------------

def scan_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return rg.scan_model_metadata(_t(spark, data_dir).model_registry)


def scan_backtest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["report_id", "position", "model_id", "kind", "percentile", "trades", "avg_pct", "win_rate"]
    return rg.scan_backtest_reports(_t(spark, data_dir).backtest_reports).select(*cols)


def latest_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.latest_model_version(_t(spark, data_dir).model_registry)


def version_retention(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return reg.version_retention(_t(spark, data_dir).model_registry, **settings)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.cv_summary(_t(spark, data_dir).model_registry)


def gate_fee_adjusted(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return gates.gate_fee_adjusted(_t(spark, data_dir).backtest_reports, **settings)


def gate_weekly(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return gates.gate_weekly(_t(spark, data_dir).backtest_reports, **settings)


def gate_forward_walk(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return gates.gate_forward_walk(_t(spark, data_dir).backtest_reports, **settings)


def gate_emergency(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return gates.gate_emergency(_t(spark, data_dir).backtest_reports, **settings)


def best_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    return gates.best_configuration(_t(spark, data_dir).backtest_reports)


def gate_champion_challenger(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    t = _t(spark, data_dir)
    return gates.gate_champion_challenger(t.backtest_reports, t.model_registry, **settings)


# Monitoring ---------------------------------------------------------------------------

def drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return monitoring.drift_scores(t.performance_log, t.model_registry)


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return monitoring.drift_alerts(t.performance_log, t.model_registry)


def retrain_decision(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    t = _t(spark, data_dir)
    return monitoring.retrain_decision(t.performance_log, t.model_registry, **settings)


def performance_history(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return monitoring.performance_history(_t(spark, data_dir).performance_log, **settings)


def metric_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metric_accuracy(_t(spark, data_dir))


def metric_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metric_roc_auc(_t(spark, data_dir))


def evaluate_recent(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    return ev.run_evaluate_recent(spark, data_dir, **settings)


# Checks of stored history and live models -------------------------------------

def bars_15m_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute bars whose resampled and stored values disagree."""
    tables = _t(spark, data_dir)
    return history_checks.disagreeing_bars(tables.candles_1m, tables.candles_15m)


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each symbol's minutes and how much of them the stored pages can fill."""
    tables = _t(spark, data_dir)
    return history_checks.candle_gaps(tables.candles_1m, tables.exchange_pages)


def prediction_outcomes(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Every stored prediction with what the price did next, written to a prediction log."""
    tables = _t(spark, data_dir)
    resolved = live_checks.prediction_outcomes(rg.probability_snapshots(tables.prob_snapshots), candle_bars(tables))
    path = log_path or new_work_path(spark, "prediction-log")
    write_parquet(resolved, path)
    return spark.read.schema(resolved.schema).parquet(path)


def feature_drift(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """How far each feature's distribution over the last days has moved from the earlier history."""
    tables = _t(spark, data_dir)
    start = F.timestamp_millis(F.max(F.col("timestamp") - F.pmod("timestamp", F.lit(300_000))))
    latest = tables.candles_1m.agg(start.alias("latest_ts"))
    return live_checks.feature_drift(feat.build_features(candle_bars(tables)), latest, days)

"""Live signal job: ranked entries with take-profit and stop-loss prices.

For every symbol of the chosen buckets the feed is checked (enough bars,
fresh enough); the latest bar of each healthy symbol is looked up in the
model's scores; scores at or above ``min_proba`` are ranked across all
symbols and the top share is kept (at least one when any qualifies); each
kept entry gets its bucket's take-profit and stop-loss prices.

The job also writes the signal document (even when empty), appends a
run-log line, and stores every scored symbol's probability as a snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions import live_keep_count
from barflow.operators.bars import BARS_300_SQL
from barflow.operators.features import FEATURES_300_SQL
from barflow.operators.frames import with_one_row
from barflow.operators.ranking import rank_in_groups
from barflow.operators.universe import bar_feeds, classify_feeds, filter_universe
from barflow.plans.common import candle_bars, greatest_candle_time, latest_version
from barflow.session import new_work_path
from barflow.sources.sinks import append_json_lines, write_json_document, write_parquet
from barflow.sources.tables import Tables

SIGNAL_COLUMNS = ["symbol", "ts", "proba", "bucket", "tp_pct", "sl_pct", "entry_price", "tp_price", "sl_price"]


def default_now(tables: Tables) -> Column:
    """Greatest candle open time plus one minute, as a timestamp literal."""
    t = greatest_candle_time(tables.candles_1m)
    return F.timestamp_millis(F.lit(int(t) + 60_000 if t is not None else 0))


def risk_levels(tables: Tables, profile: str = "standard") -> DataFrame:
    """The profile's take-profit and stop-loss percents per bucket (five rows)."""
    return F.broadcast(
        tables.risk_profile.where(F.col("profile") == F.lit(profile)).select("bucket", "tp_pct", "sl_pct").distinct()
    )


def attach_brackets(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Entry at the close; ``tp = close*(1+tp_pct/100)``, ``sl = close*(1-sl_pct/100)``."""
    return rows.join(levels, "bucket", "inner").withColumns(
        {
            "entry_price": F.col("close"),
            "tp_price": F.col("close") * (F.lit(1.0) + F.col("tp_pct") / F.lit(100.0)),
            "sl_price": F.col("close") * (F.lit(1.0) - F.col("sl_pct") / F.lit(100.0)),
        }
    )


def bracket_prices(tables: Tables, profile: str = "standard", bar_sec: int = 300) -> DataFrame:
    """Every bar of a bucketed symbol with its bucket's bracket prices."""
    bars = candle_bars(tables, bar_sec).join(tables.bucket_map.select("symbol", "bucket"), "symbol", "inner")
    out = attach_brackets(bars, risk_levels(tables, profile))
    return out.select("symbol", "ts", "bucket", "tp_pct", "sl_pct", "entry_price", "tp_price", "sl_price")


class SignalRun:
    """One live run: universe, feed status, candidates and kept signals.

    ``feeds`` may give each symbol's bar count and latest bar at ``now`` (as ``bar_feeds`` does), so that no bars are read.
    """

    def __init__(self, tables: Tables, now: Column | str | None = None, version: str | None = None, buckets="all",
                 percentile: float = 99.0, min_proba: float = 0.25, profile: str = "standard",
                 min_bars: int = 101, max_age_hours: float = 3.0, bar_sec: int = 300, bars: DataFrame | None = None,
                 feeds: DataFrame | None = None):
        self.tables = tables
        if isinstance(now, str):
            now = F.lit(now).cast("timestamp")
        self.now = now if now is not None else default_now(tables)
        self.version = version or latest_version(tables.model_scores)
        self.percentile = float(percentile)
        self.min_proba = float(min_proba)
        self.buckets = buckets
        self.universe = filter_universe(tables.bucket_map, buckets, check=False)
        self.bars = (bars if bars is not None else candle_bars(tables, bar_sec)).where(F.col("ts") <= self.now)
        self.feeds = feeds if feeds is not None else bar_feeds(self.bars)
        self.status = classify_feeds(self.feeds, self.universe, self.now, min_bars, max_age_hours)
        self.levels = risk_levels(tables, profile)

    def scored_latest(self) -> DataFrame:
        """Healthy symbols' latest bars that carry a score of the model version."""
        ok = self.status.where(F.col("status") == "ok").select("symbol", F.col("latest_ts").alias("ts"))
        scores = self.tables.model_scores.where(F.col("model_version") == F.lit(self.version)).select(
            "symbol", "ts", "proba"
        ).distinct()
        closes = self.feeds.select("symbol", "close")
        return ok.join(scores, ["symbol", "ts"], "inner").join(closes, "symbol", "inner").join(self.universe, "symbol", "inner")

    def signals(self) -> DataFrame:
        above = self.scored_latest().where(F.col("proba") >= F.lit(self.min_proba))
        ranked = rank_in_groups(above, [], [F.col("proba").desc(), F.col("symbol").asc(), F.col("ts").asc()], "rank", "n")
        kept = ranked.where(F.col("rank") <= live_keep_count(F.col("n"), self.percentile))
        return attach_brackets(kept, self.levels).select(*SIGNAL_COLUMNS)

    def diagnostics(self, signals: DataFrame | None = None) -> DataFrame:
        """Run-log figures: symbols checked, not ok, best probability, above threshold, emitted."""
        st = self.status.agg(
            F.count(F.lit(1)).alias("total_symbols_checked"),
            F.count_if(F.col("status") != "ok").alias("stale_symbols"),
        )
        sc = self.scored_latest().agg(
            F.max("proba").alias("max_probability"),
            F.count_if(F.col("proba") >= F.lit(self.min_proba)).alias("above_threshold"),
        )
        sig = (signals if signals is not None else self.signals()).agg(F.count(F.lit(1)).alias("signals_generated"))
        return with_one_row(with_one_row(st, sc), sig).select(
            F.col("total_symbols_checked").cast("bigint"),
            F.col("stale_symbols").cast("bigint"),
            "max_probability",
            F.col("above_threshold").cast("bigint"),
            F.col("signals_generated").cast("bigint"),
        )

    def document(self, signals: DataFrame) -> DataFrame:
        """The signal document: run time, configuration and the (possibly empty) signal list."""
        entry = F.struct(
            F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"),
            F.col("symbol"),
            F.col("proba").alias("probability"),
            "bucket", "tp_pct", "sl_pct", "entry_price", "tp_price", "sl_price",
        )
        buckets = ["all"] if self.buckets == "all" else ([self.buckets] if isinstance(self.buckets, str) else list(self.buckets))
        listed = signals.agg(F.sort_array(F.collect_list(F.struct(F.col("proba").alias("_p"), entry.alias("e"))), asc=False).alias("s"))
        return listed.select(
            F.date_format(self.now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("generated_at"),
            F.struct(
                F.array(*[F.lit(b) for b in buckets]).alias("buckets"),
                F.lit(self.percentile).alias("percentile"),
                F.lit(self.min_proba).alias("min_proba"),
            ).alias("config"),
            F.transform(F.col("s"), lambda x: x.getField("e")).alias("signals"),
        )

    def snapshot(self) -> DataFrame:
        """Every scored healthy symbol's probability, before any threshold, as long rows."""
        return self.scored_latest().select(self.now.alias("snapshot_ts"), "symbol", "proba")


def run_daily_signals(spark: SparkSession, data_dir: str, output_dir: str | None = None, **params) -> DataFrame:
    """Signal job: writes the document, a run-log line and a probability snapshot; returns the signals.

    The signals are written first and everything else is computed from that
    small written table, so the ranking runs once.
    """
    run = SignalRun(Tables(spark, data_dir), **params)
    out = output_dir or new_work_path(spark, "signals")
    write_parquet(run.signals(), f"{out}/signals")
    signals = spark.read.parquet(f"{out}/signals")
    write_json_document(run.document(signals), f"{out}/document")
    write_parquet(run.snapshot(), f"{out}/snapshots", mode="append")
    log = run.diagnostics(signals).select(
        F.date_format(run.now, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("timestamp"), "*"
    )
    append_json_lines(log, f"{out}/run_log")
    return signals


def latest_bar(features: DataFrame) -> DataFrame:
    """Per symbol, the latest bar whose eleven features are all present."""
    from barflow import FEATURE_NAMES
    from barflow.operators.features import complete_rows

    complete = complete_rows(features)
    picked = complete.groupBy("symbol").agg(F.max_by(F.struct("ts", "close", *FEATURE_NAMES), F.col("ts")).alias("r"))
    return picked.select("symbol", "r.ts", "r.close", *[F.col(f"r.{c}") for c in FEATURE_NAMES])


def trailing_bars(bars: DataFrame, trailing: int) -> DataFrame:
    """Each symbol's last ``trailing`` bars, from positions of a distributed numbering."""
    from barflow.operators.series import number_series

    numbered = number_series(bars)
    return numbered.where(F.col("pos") >= F.col("series_rows") - F.lit(int(trailing))).drop("pos", "series_rows")


def top_percentile_live(tables: Tables, version: str | None = None, at=None, percentile: float = 99.0,
                        min_proba: float = 0.25) -> DataFrame:
    """Live selection on one score time: threshold, then keep the top share."""
    version = version or latest_version(tables.model_scores)
    scores = tables.model_scores.where(F.col("model_version") == F.lit(version)).select("symbol", "ts", "proba").distinct()
    if at is None:
        at_ts = scores.agg(F.max("ts").alias("at"))
        rows = scores.join(F.broadcast(at_ts), scores["ts"] == at_ts["at"], "inner").select("symbol", "ts", "proba")
    else:
        rows = scores.where(F.col("ts") == at)
    above = rows.where(F.col("proba") >= F.lit(float(min_proba)))
    ranked = rank_in_groups(above, [], [F.col("proba").desc(), F.col("symbol").asc()], "rank", "n")
    return ranked.where(F.col("rank") <= live_keep_count(F.col("n"), percentile)).select("symbol", "proba", "rank")


# Reference SQL (DuckDB) for the live family, with now = greatest candle time
# plus one minute, the newest model version, all buckets, p99, min_proba 0.25
# and the standard risk profile.
_LIVE_CTES = f"""
bars AS ({BARS_300_SQL}),
nowt AS (SELECT epoch_ms(max("timestamp") + 60000) AS now FROM candles_1m),
per AS (SELECT symbol, count(*) AS bars, max(ts) AS latest_ts
        FROM bars, nowt WHERE ts <= now GROUP BY symbol),
status AS (
    SELECT u.symbol, coalesce(p.bars, 0) AS bars, p.latest_ts,
           (epoch_us(n.now) - epoch_us(p.latest_ts)) / 3600000000.0 AS age_hours,
           CASE WHEN p.latest_ts IS NULL THEN 'missing'
                WHEN p.bars < 101 THEN 'short'
                WHEN (epoch_us(n.now) - epoch_us(p.latest_ts)) / 3600000000.0 > 3.0 THEN 'stale'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT symbol FROM bucket_map) u CROSS JOIN nowt n LEFT JOIN per p USING (symbol)),
scores AS (
    SELECT DISTINCT symbol, timezone('UTC', ts) AS ts, proba FROM model_scores
    WHERE model_version = (SELECT max(model_version) FROM model_scores)),
scored AS (
    SELECT st.symbol, st.latest_ts AS ts, s.proba, b.close, m.bucket
    FROM status st
    JOIN scores s ON s.symbol = st.symbol AND s.ts = st.latest_ts
    JOIN bars b ON b.symbol = st.symbol AND b.ts = st.latest_ts
    JOIN bucket_map m ON m.symbol = st.symbol
    WHERE st.status = 'ok'),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY proba DESC, symbol, ts) AS rank, count(*) OVER () AS n
    FROM scored WHERE proba >= 0.25),
kept AS (
    SELECT k.symbol, k.ts, k.proba, k.bucket, r.tp_pct, r.sl_pct, k.close AS entry_price,
           k.close * (1 + r.tp_pct / 100) AS tp_price, k.close * (1 - r.sl_pct / 100) AS sl_price
    FROM ranked k
    JOIN (SELECT DISTINCT bucket, tp_pct, sl_pct FROM risk_profile WHERE profile = 'standard') r USING (bucket)
    WHERE k.rank <= greatest(1, floor(CAST(k.n AS DOUBLE) * (100.0::DOUBLE - 99.0::DOUBLE) / 100.0::DOUBLE)))
"""

FEED_STATUS_SQL = f"WITH {_LIVE_CTES} SELECT symbol, bars, latest_ts, age_hours, status FROM status"

DAILY_SIGNALS_SQL = f"""
WITH {_LIVE_CTES}
SELECT symbol, ts, proba, bucket, tp_pct, sl_pct, entry_price, tp_price, sl_price FROM kept
"""

SIGNAL_DIAGNOSTICS_SQL = f"""
WITH {_LIVE_CTES}
SELECT (SELECT count(*) FROM status) AS total_symbols_checked,
       (SELECT count(*) FROM status WHERE status <> 'ok') AS stale_symbols,
       (SELECT max(proba) FROM scored) AS max_probability,
       (SELECT count(*) FROM scored WHERE proba >= 0.25) AS above_threshold,
       (SELECT count(*) FROM kept) AS signals_generated
"""

TOP_PERCENTILE_LIVE_SQL = """
WITH scores AS (
    SELECT DISTINCT symbol, ts, proba FROM model_scores
    WHERE model_version = (SELECT max(model_version) FROM model_scores)),
at_rows AS (SELECT * FROM scores WHERE ts = (SELECT max(ts) FROM scores) AND proba >= 0.25),
ranked AS (SELECT symbol, proba, row_number() OVER (ORDER BY proba DESC, symbol) AS rank, count(*) OVER () AS n
           FROM at_rows)
SELECT symbol, proba, rank FROM ranked
WHERE rank <= greatest(1, floor(CAST(n AS DOUBLE) * (100.0::DOUBLE - 99.0::DOUBLE) / 100.0::DOUBLE))
"""

BRACKET_PRICES_SQL = f"""
SELECT b.symbol, b.ts, m.bucket, r.tp_pct, r.sl_pct, b.close AS entry_price,
       b.close * (1 + r.tp_pct / 100) AS tp_price, b.close * (1 - r.sl_pct / 100) AS sl_price
FROM ({BARS_300_SQL}) b
JOIN bucket_map m ON m.symbol = b.symbol
JOIN (SELECT DISTINCT bucket, tp_pct, sl_pct FROM risk_profile WHERE profile = 'standard') r ON r.bucket = m.bucket
"""

LATEST_BAR_SQL = f"""
SELECT symbol, ts, close, ret_5m, ret_1h, ret_4h, ret_24h, vol_spike, volatility_1h, volatility_4h,
       hl_spread, bar_return, sma_distance, rsi14
FROM ({FEATURES_300_SQL}) f
WHERE isfinite(ret_5m) AND isfinite(ret_1h) AND isfinite(ret_4h) AND isfinite(ret_24h) AND isfinite(vol_spike)
  AND isfinite(volatility_1h) AND isfinite(volatility_4h) AND isfinite(hl_spread) AND isfinite(bar_return)
  AND isfinite(sma_distance) AND isfinite(rsi14)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1
"""

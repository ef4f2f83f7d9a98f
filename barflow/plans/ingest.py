"""Candle ingest: backfill appends, keyed upserts, page-log summaries and request plans.

The candle store is a Parquet folder partitioned by UTC ``date``.  Two
write rules exist: a backfill appends only keys the store does not hold
yet (the first arrival wins), and an upsert lets the latest arrival of each
key win.  Upserts rewrite only the date partitions their rows touch: the
merged partitions are staged first and then swapped in with dynamic
partition overwrite, so a store is never read and overwritten by one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from barflow.functions import utc_date
from barflow.operators.frames import with_one_row
from barflow.operators.minute_sets import without_stored_keys
from barflow.plans.day_summaries import write_days
from barflow.session import new_work_path
from barflow.sources.candles import CANDLE_COLUMNS, latest_candles, validate_candles
from barflow.sources.exchange import decode_klines, parsed_pages
from barflow.sources.sinks import write_json_document, write_parquet
from barflow.sources.tables import CANDLE_SCHEMA, Tables

STORE_SCHEMA = StructType(CANDLE_SCHEMA.fields + [StructField("date", DateType(), True)])
MS_PER_DAY = 86_400_000


def with_date(candles: DataFrame) -> DataFrame:
    return candles.withColumn("date", utc_date(F.timestamp_millis("timestamp")))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The candle rows of a store folder (empty when the folder does not exist yet)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def upsert_candles(spark: SparkSession, store_path: str, rows: DataFrame, quarantine_path: str | None = None,
                   staging_path: str | None = None, days_path: str | None = None, bar_sec: int = 300) -> DataFrame:
    """Merge ``rows`` into the store so that the latest arrival of each key wins.

    Rows with a null price or volume, or high below low, are still merged
    (validation is its own step) but are also appended to ``quarantine_path``.
    The store's summary per day, if ``days_path`` names it, is brought up to date.
    Returns the touched dates.  Merging the same rows again changes nothing.
    """
    incoming = with_date(rows.select(*CANDLE_COLUMNS))
    touched = [r["date"] for r in incoming.select("date").distinct().collect()]
    if quarantine_path:
        bad = validate_candles(rows).where(
            F.col("reason").isin("null_price", "null_volume") | (F.col("high") < F.col("low"))
        )
        write_parquet(bad, quarantine_path, mode="append")
    if not touched:
        return spark.createDataFrame([], "date date")
    existing = read_store(spark, store_path).where(F.col("date").isin(touched))
    merged = with_date(latest_candles(existing.drop("date").unionByName(incoming.drop("date"))))
    staging = staging_path or new_work_path(spark, "staged-candles")
    write_parquet(merged.hint("rebalance", F.col("date")), staging, partition_by=["date"])  # few files a date
    staged = spark.read.schema(STORE_SCHEMA).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(store_path))
    if days_path:
        write_days(staged, days_path, bar_sec)
    if staging_path is None:
        remove_path(spark, staging)
    return spark.createDataFrame([(d,) for d in touched], "date date")


def remove_path(spark: SparkSession, path: str) -> None:
    """Deletes a staging folder this module created earlier in the same run."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


def run_upsert_candles(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       table: str = "candles_1m") -> DataFrame:
    """Upsert job over a stored candle table into a fresh store; returns the store's rows."""
    out = output_dir or new_work_path(spark, "upsert")
    upsert_candles(spark, f"{out}/store", Tables(spark, data_dir).__getattr__(table), f"{out}/quarantine")
    return read_store(spark, f"{out}/store").select(*CANDLE_COLUMNS)


def backfill_rows(pages: DataFrame, market: str = "spot", interval: str = "1m") -> DataFrame:
    """Decoded candles of usable pages, one per key: the first arrival wins.

    Arrival order is the page's fetch time, then page id, then the
    candle's position in the page.
    """
    k = decode_klines(pages.where((F.col("market") == market) & (F.col("interval") == interval)), with_position=True)
    k = k.where(F.col("open_ms").isNotNull())
    first = k.groupBy("symbol", F.col("open_ms").alias("timestamp")).agg(
        F.min_by(F.struct("open", "high", "low", "close", "volume", "fetched_at"),
                 F.struct("fetched_at", "page_id", "position")).alias("c")
    )
    return first.select(
        "symbol", "timestamp", "c.open", "c.high", "c.low", "c.close", "c.volume",
        F.col("c.fetched_at").alias("created_at"),
    )


def run_ingest_insert_ignore(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backfill job: appends new 1-minute spot candles and writes a small report.

    The store is the stored ``candles_1m`` table plus this job's append
    folder, so a rerun over the same pages finds every key and inserts nothing.
    """
    t = Tables(spark, data_dir)
    out = output_dir or new_work_path(spark, "backfill")
    appended = f"{out}/appended"
    store = t.candles_1m.select("symbol", "timestamp").unionByName(read_store(spark, appended).select("symbol", "timestamp"))
    decoded = f"{out}/decoded"
    write_parquet(backfill_rows(t.exchange_pages), decoded)
    inserted = without_stored_keys(spark.read.schema(CANDLE_SCHEMA).parquet(decoded), store)
    staged = f"{out}/staged"
    write_parquet(inserted, staged)
    batch = spark.read.schema(CANDLE_SCHEMA).parquet(staged)
    write_parquet(with_date(batch), appended, mode="append", partition_by=["date"])
    report = with_one_row(t.exchange_pages.agg(F.count(F.lit(1)).alias("pages_read")),
                          batch.agg(F.count(F.lit(1)).alias("rows_inserted")))
    write_json_document(report, f"{out}/report")
    return batch


def ingest_summary(pages: DataFrame) -> DataFrame:
    """Per (symbol, market, interval) and in total: pages, errors, empties, rows and rate."""
    p = parsed_pages(pages)
    usable = F.col("problem").isNull()
    g = p.groupingSets([["symbol", "market", "interval"], []], "symbol", "market", "interval").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~usable).alias("error_pages"),
        F.count_if(usable & (F.size("rows") == 0)).alias("empty_pages"),
        F.coalesce(F.sum(F.when(usable, F.size("rows"))), F.lit(0)).alias("rows_fetched"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    seconds = (F.unix_micros("last_fetch") - F.unix_micros("first_fetch")) / F.lit(1_000_000.0)
    return g.select(
        "symbol", "market", "interval",
        F.col("pages").cast("bigint"), F.col("error_pages").cast("bigint"), F.col("empty_pages").cast("bigint"),
        F.col("rows_fetched").cast("bigint"), "first_fetch", "last_fetch",
        F.when(seconds > 0, F.col("rows_fetched") / seconds).alias("rows_per_second"),
        (F.col("error_pages") == 0).alias("completed"),
    )


def backfill_ranges(tables: Tables, now_ms: int | None = None, months_back: int = 6, bar_sec: int = 60,
                    page_bars: int = 1000) -> DataFrame:
    """Half-open request ranges of ``page_bars`` bars per configured symbol, from its start to now.

    The start is ``min(now - 30*months_back days, earliest stored - 1 day)``.
    """
    candles = tables.candles_1m
    if now_ms is None:
        now_ms = int(candles.agg(F.max("timestamp")).first()[0] or 0) + 60_000
    lookback = int(now_ms) - 30 * int(months_back) * MS_PER_DAY
    earliest = candles.groupBy("symbol").agg(F.min("timestamp").alias("earliest"))
    uni = tables.bucket_map.select("symbol").distinct().join(earliest, "symbol", "left")
    step = int(page_bars) * int(bar_sec) * 1000
    start = F.least(F.lit(lookback), F.coalesce(F.col("earliest") - F.lit(MS_PER_DAY), F.lit(lookback)))
    n = F.floor((F.lit(int(now_ms)) - F.col("start") + F.lit(step - 1)) / F.lit(step))
    planned = uni.withColumn("start", start).withColumn("n", n).where(F.col("n") > 0)
    r = planned.select("symbol", "start", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("i"))
    return r.select(
        "symbol",
        F.col("i").cast("int").alias("range_no"),
        F.timestamp_millis(F.col("start") + F.col("i") * F.lit(step)).alias("range_start"),
        F.timestamp_millis(F.least(F.col("start") + (F.col("i") + 1) * F.lit(step), F.lit(int(now_ms)))).alias("range_end"),
    )


# Reference SQL (DuckDB).
UPSERT_CANDLES_SQL = """
SELECT symbol, "timestamp", open, high, low, close, volume, created_at
FROM candles_1m
QUALIFY row_number() OVER (
    PARTITION BY symbol, "timestamp"
    ORDER BY created_at DESC, volume DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC) = 1
"""

INGEST_INSERT_IGNORE_SQL = """
WITH p AS (
    SELECT page_id, symbol, fetched_at, from_json(body, '[["VARCHAR"]]') AS rows
    FROM exchange_pages
    WHERE http_status = 200 AND market = 'spot' AND "interval" = '1m'
      AND body IS NOT NULL AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'),
k AS (SELECT page_id, symbol, fetched_at, unnest(range(len(rows))) AS position, rows FROM p),
c AS (
    SELECT symbol, coalesce(TRY_CAST(rows[position + 1][1] AS BIGINT),
                            CAST(TRY_CAST(rows[position + 1][1] AS DOUBLE) AS BIGINT)) AS "timestamp",
           TRY_CAST(rows[position + 1][2] AS DOUBLE) AS open, TRY_CAST(rows[position + 1][3] AS DOUBLE) AS high,
           TRY_CAST(rows[position + 1][4] AS DOUBLE) AS low, TRY_CAST(rows[position + 1][5] AS DOUBLE) AS close,
           TRY_CAST(rows[position + 1][6] AS DOUBLE) AS volume, fetched_at AS created_at, page_id, position
    FROM k)
SELECT symbol, "timestamp", open, high, low, close, volume, created_at FROM c
WHERE "timestamp" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM candles_1m s WHERE s.symbol = c.symbol AND s."timestamp" = c."timestamp")
QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY created_at, page_id, position) = 1
"""

INGEST_SUMMARY_SQL = """
WITH p AS (
    SELECT *, coalesce(http_status = 200 AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY', false) AS usable
    FROM exchange_pages),
g AS (
    SELECT symbol, market, "interval", count(*) AS pages,
           count(*) FILTER (WHERE NOT usable) AS error_pages,
           count(*) FILTER (WHERE (CASE WHEN usable THEN json_array_length(body) END) = 0) AS empty_pages,
           coalesce(sum(CASE WHEN usable THEN json_array_length(body) END), 0) AS rows_fetched,
           min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
    FROM p GROUP BY GROUPING SETS ((symbol, market, "interval"), ()))
SELECT symbol, market, "interval", pages, error_pages, empty_pages, rows_fetched, first_fetch, last_fetch,
       CASE WHEN epoch_us(last_fetch) - epoch_us(first_fetch) > 0
            THEN rows_fetched / ((epoch_us(last_fetch) - epoch_us(first_fetch)) / 1000000.0) END AS rows_per_second,
       error_pages = 0 AS completed
FROM g
"""

BACKFILL_RANGES_SQL = """
WITH nowt AS (SELECT max("timestamp") + 60000 AS now FROM candles_1m),
e AS (SELECT symbol, min("timestamp") AS earliest FROM candles_1m GROUP BY symbol),
u AS (SELECT b.symbol, least(n.now - CAST(180 AS BIGINT) * 86400000,
                             coalesce(e.earliest - 86400000, n.now - CAST(180 AS BIGINT) * 86400000)) AS start, n.now
      FROM (SELECT DISTINCT symbol FROM bucket_map) b CROSS JOIN nowt n LEFT JOIN e USING (symbol)),
r AS (SELECT symbol, start, now, unnest(range(CAST(ceil((now - start) / 60000000.0) AS BIGINT))) AS i FROM u
      WHERE now > start)
SELECT symbol, CAST(i AS INTEGER) AS range_no, epoch_ms(start + i * 60000000) AS range_start,
       epoch_ms(least(start + (i + 1) * 60000000, now)) AS range_end
FROM r
"""

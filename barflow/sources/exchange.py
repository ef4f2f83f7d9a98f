"""Decoders for stored exchange responses: kline pages and candle-API payloads.

Both arrive as JSON text in a column, parsed JVM-side under a declared schema; a body that fails to parse completely
yields null, and such pages are routed to a quarantine table with a reason
instead of being half-read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import mixed_epoch_to_ts, whole_json

KLINE_PAGE_SCHEMA = "array<array<string>>"

PAYLOAD_SCHEMA = (
    "struct<symbol:string, tf:string, count:bigint, "
    "candles:array<struct<ts:bigint, open:double, high:double, low:double, close:double, vol:double>>>"
)


def _as_long(text: Column) -> Column:
    """Integer text, also written in exponent form (``1.7E12``), as a bigint."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").cast("bigint"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``rows`` (the parsed array, or null) and a ``problem`` (null when usable)."""
    parsed = whole_json(F.col("body"), KLINE_PAGE_SCHEMA)
    rows = F.when(F.forall(parsed, lambda k: k.isNotNull()), parsed)
    problem = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status").cast("string")))
        .when(F.col("body").isNull(), F.lit("null_body"))
        .when(F.col("rows").isNull(), F.lit("unparsable_body"))
    )
    return pages.withColumn("rows", rows).withColumn("problem", problem)


def decode_klines(pages: DataFrame, with_position: bool = False) -> DataFrame:
    """One candle row per inner array of every usable page (status 200, fully parsable).

    Position 0 is the open time in epoch ms, 1 to 5 are open, high, low,
    close and volume as text (null when a value does not parse); later
    positions are ignored.  Repeats across pages are kept, one row each.
    """
    p = parsed_pages(pages).where(F.col("problem").isNull())
    exploded = p.select(
        "page_id", "symbol", "market", "interval", "fetched_at", F.posexplode("rows").alias("position", "k")
    )
    cols = [
        "page_id",
        "symbol",
        "market",
        "interval",
        F.timestamp_millis(_as_long(F.get(F.col("k"), 0))).alias("open_time"),
        F.get(F.col("k"), 1).try_cast("double").alias("open"),
        F.get(F.col("k"), 2).try_cast("double").alias("high"),
        F.get(F.col("k"), 3).try_cast("double").alias("low"),
        F.get(F.col("k"), 4).try_cast("double").alias("close"),
        F.get(F.col("k"), 5).try_cast("double").alias("volume"),
    ]
    if with_position:
        cols += ["fetched_at", "position", _as_long(F.get(F.col("k"), 0)).alias("open_ms")]
    return exploded.select(*cols)


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages that failed or cannot be parsed, with the reason."""
    return parsed_pages(pages).where(F.col("problem").isNotNull()).select(
        "page_id", "symbol", "market", "interval", "http_status", F.col("problem").alias("reason")
    )


def _payload_objects(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("p", whole_json(F.col("body"), PAYLOAD_SCHEMA)).where(F.col("p").isNotNull() & F.col("p.candles").isNotNull())


def decode_candle_payloads(payloads: DataFrame) -> DataFrame:
    """One bar per element of ``candles`` in every usable payload.

    A payload counts when it is a JSON object with a positive ``count`` and
    a ``candles`` array; the count need not equal the array length.  Epochs
    above 1e12 are milliseconds, others seconds.  Candles missing a price
    are dropped; ``vol`` becomes ``volume``.
    """
    ok = _payload_objects(payloads).where(F.col("p.count") > 0)
    c = ok.select(
        "payload_id",
        F.coalesce(F.col("p.symbol"), F.col("symbol")).alias("symbol"),
        F.col("p.tf").alias("tf"),
        F.explode("p.candles").alias("c"),
    )
    return c.where(
        F.col("c.open").isNotNull() & F.col("c.high").isNotNull() & F.col("c.low").isNotNull() & F.col("c.close").isNotNull()
    ).select(
        "payload_id",
        "symbol",
        "tf",
        mixed_epoch_to_ts(F.col("c.ts")).alias("ts"),
        F.col("c.open").alias("open"),
        F.col("c.high").alias("high"),
        F.col("c.low").alias("low"),
        F.col("c.close").alias("close"),
        F.col("c.vol").alias("volume"),
    )


def payload_epochs(payloads: DataFrame) -> DataFrame:
    """Every raw ``candles[].ts`` of parsable payloads with its position and UTC timestamp."""
    ok = _payload_objects(payloads)
    e = ok.select("payload_id", F.posexplode("p.candles").alias("position", "c"))
    return e.select(
        "payload_id",
        F.col("position").cast("int").alias("position"),
        F.col("c.ts").alias("raw"),
        mixed_epoch_to_ts(F.col("c.ts")).alias("ts"),
    )


# Reference SQL (DuckDB).
DECODE_KLINES_SQL = """
WITH p AS (
    SELECT page_id, symbol, market, "interval",
           from_json(body, '[["VARCHAR"]]') AS rows
    FROM exchange_pages
    WHERE http_status = 200 AND body IS NOT NULL AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'),
k AS (SELECT page_id, symbol, market, "interval", unnest(rows) AS k FROM p)
SELECT page_id, symbol, market, "interval",
       epoch_ms(coalesce(TRY_CAST(k[1] AS BIGINT), CAST(TRY_CAST(k[1] AS DOUBLE) AS BIGINT))) AS open_time,
       TRY_CAST(k[2] AS DOUBLE) AS open, TRY_CAST(k[3] AS DOUBLE) AS high, TRY_CAST(k[4] AS DOUBLE) AS low,
       TRY_CAST(k[5] AS DOUBLE) AS close, TRY_CAST(k[6] AS DOUBLE) AS volume
FROM k
"""

_PAYLOAD_CTE = """
p AS (
    SELECT payload_id, symbol AS row_symbol,
           from_json(body, '{"symbol":"VARCHAR","tf":"VARCHAR","count":"BIGINT",
                             "candles":[{"ts":"BIGINT","open":"DOUBLE","high":"DOUBLE","low":"DOUBLE",
                                         "close":"DOUBLE","vol":"DOUBLE"}]}') AS j
    FROM candle_payloads
    WHERE body IS NOT NULL AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT')
"""

DECODE_CANDLE_PAYLOADS_SQL = f"""
WITH {_PAYLOAD_CTE},
c AS (SELECT payload_id, coalesce(j.symbol, row_symbol) AS symbol, j.tf AS tf, unnest(j.candles) AS c
      FROM p WHERE j.count > 0 AND j.candles IS NOT NULL)
SELECT payload_id, symbol, tf,
       CASE WHEN c.ts > 1000000000000 THEN epoch_ms(c.ts) ELSE epoch_ms(c.ts * 1000) END AS ts,
       c.open AS open, c.high AS high, c.low AS low, c.close AS close, c.vol AS volume
FROM c
WHERE c.open IS NOT NULL AND c.high IS NOT NULL AND c.low IS NOT NULL AND c.close IS NOT NULL
"""

NORMALIZE_EPOCH_SQL = f"""
WITH {_PAYLOAD_CTE},
c AS (SELECT payload_id, unnest(range(len(j.candles))) AS position, j.candles AS cs FROM p WHERE j.candles IS NOT NULL)
SELECT payload_id, CAST(position AS INTEGER) AS position, cs[position + 1].ts AS raw,
       CASE WHEN cs[position + 1].ts > 1000000000000 THEN epoch_ms(cs[position + 1].ts)
            ELSE epoch_ms(cs[position + 1].ts * 1000) END AS ts
FROM c
"""

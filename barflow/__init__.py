"""barflow: market time-series analytics on Spark.

Candles are ingested, audited and resampled into OHLCV bars; bars get rolling
features and forward labels; boosted-tree classifiers are trained and
validated with MLlib; scores are ranked into signals with take-profit and
stop-loss levels; historical outcomes are backtested after fees; and models
are monitored for drift.  Every step is a DataFrame -> DataFrame function, so
Catalyst plans whole jobs and the same code runs on a laptop or a cluster.
"""

FEATURE_NAMES = [
    "ret_5m",
    "ret_1h",
    "ret_4h",
    "ret_24h",
    "vol_spike",
    "volatility_1h",
    "volatility_4h",
    "hl_spread",
    "bar_return",
    "sma_distance",
    "rsi14",
]

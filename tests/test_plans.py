"""Physical plans: filters reach the scans, and no step gathers a symbol or the whole table in one task."""

import re

from barflow.operators.features import build_features
from barflow.operators.ranking import scored_bars
from barflow.plans.common import candle_bars
from barflow.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_scan_gets_the_version_filter_and_only_needed_columns(spark, sf001):
    t = Tables(spark, sf001)
    version = t.model_scores.first()["model_version"]
    plan = _plan(scored_bars(t.model_scores, candle_bars(t, 300), t.bucket_map, version))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "model_version" in line)
    assert "EqualTo(model_version" in scan
    assert re.search(r"ReadSchema: struct<model_version:string,symbol:string,ts:timestamp,proba:double>", scan)


def test_feature_windows_are_partitioned_by_chunk(spark, sf001):
    plan = _plan(build_features(candle_bars(Tables(spark, sf001), 300), 300))
    specs = re.findall(r"windowspecdefinition\(([^,]+), ([^,]+),", plan)
    assert specs
    for first, second in specs:
        # every frame over the bar series is keyed by symbol and chunk, never by symbol alone
        if first.startswith("symbol") and not second.startswith("_chunk"):
            assert "ts" not in second, f"window over a whole symbol: {first}, {second}"
    assert "SinglePartition" not in plan

"""Jobs pass their settings on, from Python and from the command line."""

import argparse

import pytest

from barflow import jobs
from barflow.__main__ import setting


def test_settings_are_json_or_text():
    assert setting("min_proba=0.3") == ("min_proba", 0.3)
    assert setting('buckets=["high", "ultra"]') == ("buckets", ["high", "ultra"])
    assert setting("now=2025-01-02 03:04:05") == ("now", "2025-01-02 03:04:05")
    with pytest.raises(argparse.ArgumentTypeError):
        setting("min_proba")


def test_selection_follows_its_settings(spark, sf001):
    usual = jobs.top_percentile_daily(spark, sf001)
    strict = jobs.top_percentile_daily(spark, sf001, percentile=90.0, min_proba=0.6).collect()
    keys = {(r["symbol"], r["ts"]) for r in usual.collect()}
    assert strict and min(r["proba"] for r in strict) >= 0.6
    assert {(r["symbol"], r["ts"]) for r in strict} - keys  # a wider share keeps entries the usual one drops


def test_feeds_are_judged_at_the_given_time(spark, sf001):
    early = {r["status"] for r in jobs.feed_status(spark, sf001, now="1990-01-01 00:00:00").collect()}
    assert early == {"missing"}
    short = jobs.feed_status(spark, sf001, min_bars=10**9).where("bars > 0").select("status").distinct().collect()
    assert [r["status"] for r in short] == ["short"]


def test_unknown_settings_are_refused(spark, sf001):
    with pytest.raises(TypeError, match="min_probability"):
        jobs.top_percentile_daily(spark, sf001, min_probability=0.5)


def test_holdout_share(spark, sf001):
    counts = {r["split"]: r["count"] for r in jobs.holdout_split(spark, sf001, frac=0.5).groupBy("split").count().collect()}
    assert abs(counts["train"] - counts["test"]) <= 1

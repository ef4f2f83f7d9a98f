"""Signals from saved models and the monitoring loop, over two runs in one folder each."""

import json
import os

import pytest
from barflow.plans import monitor_loop
from barflow.sources.tables import Tables


def json_lines(folder):
    return [json.loads(line) for f in sorted(os.listdir(folder)) if f.endswith(".json") for line in open(os.path.join(folder, f))]


def test_nothing_to_evaluate_logs_nothing(spark, sf001, tmp_path):
    assert monitor_loop.monitor_and_retrain(Tables(spark, sf001), str(tmp_path), version="unknown").count() == 0
    assert not os.listdir(tmp_path)

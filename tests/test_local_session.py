"""The command line in a process of its own, without any Spark configuration."""

import os
import subprocess
import sys

import duckdb

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_backtest_command_without_configuration(tmp_path, sf001):
    (tmp_path / "conf").mkdir()
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK_")} | {"SPARK_CONF_DIR": str(tmp_path / "conf")}
    command = [sys.executable, "-m", "barflow", "backtest_report", sf001, str(tmp_path / "out"), "--master", "local[4]", "--partitions", "4"]
    subprocess.run(command, cwd=ROOT, env=env, check=True, timeout=600)
    assert duckdb.sql(f"SELECT count(*) FROM '{tmp_path}/out/*.parquet'").fetchall()[0][0] > 0

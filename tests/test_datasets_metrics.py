import pytest
from pyspark.sql import functions as F

from barflow.functions import count_below
from barflow.operators.metrics import roc_auc
from barflow.plans import datasets as ds
from barflow.sources.tables import Tables
from tests.compare import assert_same


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


@pytest.fixture(scope="module")
def data(t):
    return ds.LabelledRows(t)


def test_labelled_rows(data, duck):
    assert assert_same(data.rows, duck, ds.LABELLED_ROWS_SQL, key=["symbol", "ts"], tol=1e-7) > 0


def test_dataset_profile(data, duck):
    assert assert_same(ds.dataset_profile(data), duck, ds.DATASET_PROFILE_SQL) == 1


def test_holdout_split(data, duck):
    got = ds.holdout_split(data.rows).select("symbol", "ts", "split")
    assert assert_same(got, duck, ds.HOLDOUT_SPLIT_SQL, key=["symbol", "ts"]) > 0
    bounds = got.groupBy("split").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).collect()
    b = {r.split: r for r in bounds}
    assert b["train"].hi <= b["test"].lo


def test_walk_forward_folds(data, duck):
    got = ds.walk_forward_folds(data.rows).select("fold", "symbol", "ts", "role")
    assert assert_same(got, duck, ds.WALK_FORWARD_FOLDS_SQL, key=["fold", "symbol", "ts"]) > 0


def test_folds_example(spark):
    import datetime as dt

    rows = spark.createDataFrame([("S", dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i)) for i in range(10)], "symbol string, ts timestamp")
    got = ds.walk_forward_folds(rows, 3).where("role = 'test'").groupBy("fold").agg(F.sort_array(F.collect_list(F.minute("ts"))).alias("p")).orderBy("fold").collect()
    assert [r.p for r in got] == [[4, 5], [6, 7], [8, 9]]


def test_split_by_date(t, duck):
    got = ds.split_by_date(t).select("symbol", "ts", "split")
    assert assert_same(got, duck, ds.SPLIT_BY_DATE_SQL, key=["symbol", "ts"]) > 0


def test_write_holdout_round_trip(spark, t, duck, tmp_path):
    got = ds.write_holdout(spark, t, str(tmp_path / "holdout"))
    assert assert_same(got, duck, ds.WRITE_HOLDOUT_SQL, key=["symbol", "ts"]) > 0


def test_semi_join_training_universe(t, duck):
    got = ds.semi_join_training_universe(t)
    assert_same(got, duck, ds.SEMI_JOIN_TRAINING_UNIVERSE_SQL, key=["symbol", "timestamp"])


def test_auc_example_and_ties(spark):
    df = spark.createDataFrame([(0.1, False), (0.4, False), (0.4, True), (0.8, True)], "proba double, target boolean")
    assert roc_auc(df, []).first().auc == 0.875
    one_class = spark.createDataFrame([(0.1, True), (0.3, True)], "proba double, target boolean")
    assert roc_auc(one_class, []).first().auc is None


def test_auc_matches_pairwise_count_across_many_bins(spark):
    import random

    rnd = random.Random(7)
    rows = [(round(rnd.random(), 3), rnd.random() < 0.3) for _ in range(3000)]
    df = spark.createDataFrame(rows, "proba double, target boolean")
    pos = [p for p, y in rows if y]
    neg = [p for p, y in rows if not y]
    want = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))
    got = roc_auc(df.repartition(5), [], bins=16).first().auc
    assert got == pytest.approx(want, abs=1e-12)
    # invariant under an increasing transform of the score
    assert roc_auc(df.withColumn("proba", F.col("proba") * 3 + 1), []).first().auc == pytest.approx(want, abs=1e-12)


def test_bounds_of_many_groups_are_not_broadcast(spark):
    """Copies of each group's bounds for its slices would all pass through Spark's driver."""
    scored = spark.range(4000).select((F.col("id") % 40).alias("symbol"), F.rand(1).alias("proba"), (F.rand(2) > 0.5).alias("target"))
    found = roc_auc(scored, ["symbol"])
    assert found.count() == 40 and len(found.collect()) == 40
    lines = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*|")) for line in lines]
    copies = [i for i, line in enumerate(lines) if "Generate explode" in line]
    assert copies
    for i in copies:
        above = (lines[j] for j in range(i, -1, -1) if depth[j] <= min(depth[j : i + 1]))  # what the copies go through
        assert "SortMergeJoin" in next(line for line in above if "BroadcastExchange" in line or "Join" in line)


@pytest.mark.parametrize("size", [1, 2, 7, 8, 255])
def test_count_below_halves_the_bounds(spark, size):
    """Equal bounds, values on a bound and beyond all of them give what a plain count gives."""
    bounds = sorted((i * 7 % 11) / 2 for i in range(size))
    rows = spark.createDataFrame([(v / 4,) for v in range(-2, 30)], "value double")
    below = count_below(F.array(*map(F.lit, bounds)), F.col("value"), size)
    assert [r["n"] for r in rows.select(below.alias("n")).collect()] == [sum(b < v / 4 for b in bounds) for v in range(-2, 30)]

"""Neighbour recall against all pairs, and archive damage that the test makes itself."""

import numpy as np
from pyspark.sql import functions as F

from barflow.llm import fixity
from barflow.llm.neighbours import nearest_neighbours


def test_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(1500, 16))
    vectors *= np.random.default_rng(5).uniform(0.9, 1.0, (1500, 1)) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[700:730] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0, None] * 8), (2080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert max(found) < 1500
    scores, hits = vectors @ vectors.T, 0
    for query, best in found.items():
        order = [i for i in np.lexsort((np.arange(1500), -scores[query].round(12))) if i != query][:10]
        hits += len({v for v, _ in best.values()} & set(order))
    assert hits / (10 * 75) >= 0.9
    assert [found[40][r][0] for r in range(1, 11)] == list(range(700, 710)) or found[40][1][1] > scores[40][700]


def neighbours_found(spark, vectors, **options):
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, **options).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    return found


def test_small_tables_are_found_whole(spark):
    vectors = np.random.default_rng(6).normal(size=(15, 16))
    assert neighbours_found(spark, vectors) == {0: set(range(1, 15))}


def test_one_long_vector_and_crowded_buckets(spark):
    random = np.random.default_rng(7)
    vectors = random.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1000:] = vectors[1000] + random.normal(size=(1000, 16)) * 1e-4
    vectors[7] *= 1e6
    found, scores = neighbours_found(spark, vectors, rows_per_shard=300), vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert set(found) == set(range(0, 2000, 20)) and {len(ids) for ids in found.values()} == {20}
    hits = sum(len(ids & set(np.argsort(-scores[query])[:20])) for query, ids in found.items())
    assert hits / (20 * len(found)) >= 0.9


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://made.up/{i}", "page " * (i % 7)) for i in range(2500)] + [(2500, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages)
    worse = records.where("page_id <> 2500").withColumn("record", F.when(
        F.col("page_id").isin(3, 1700), F.overlay("record", F.lit(b"?"), F.lit(5))).otherwise(F.col("record")))
    found = fixity.audit_replicas(fixity.catalogue(records), fixity.catalogue(worse), fanout=8).collect()
    assert {(r["archive"], r["ordinal"], r["state"]) for r in found} == {(0, 3, "damaged"), (1, 700, "damaged"), (2, 500, "missing")}
    assert fixity.audit_replicas(fixity.catalogue(records), fixity.catalogue(records)).count() == 0


def test_damage_behind_a_longer_record_is_not_a_move(spark):
    """Pages and damage are made up for the test."""
    records = fixity.warc_records(spark.createDataFrame([(i, f"http://made.up/{i}", "page") for i in range(6)], "page_id long, url string, html string"))
    changed = F.when(F.col("page_id") == 2, F.concat("record", F.lit(b"more"))).when(
        F.col("page_id") == 4, F.overlay("record", F.lit(b"?"), F.lit(5))).otherwise(F.col("record"))
    found = fixity.audit_replicas(fixity.catalogue(records), fixity.catalogue(records.withColumn("record", changed))).collect()
    assert {r["ordinal"]: r["state"] for r in found} == {2: "damaged", 3: "moved", 4: "damaged", 5: "moved"}

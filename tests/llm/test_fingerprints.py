"""Likeness of edited versions. The texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from barflow.llm.fingerprints import likeness, version


def likeness_of(spark, pairs):
    table = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id int, a string, b string")
    table = table.select("id", version(F.col("a")).alias("va"), version(F.col("b")).alias("vb"))
    return [r[0] for r in table.orderBy("id").select(likeness("va", "vb")).collect()]


def words(seed, count):
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghijklmnop", k=source.randint(2, 8))) for _ in range(count))


def test_half_replaced_texts_stay_alike(spark):
    pairs = []
    for chars in (40, 90, 300, 790, 810, 3000):
        text, other = words(chars, chars)[:chars], words(chars + 1, chars)[:chars]
        pairs.append((text, text[: chars - chars // 2] + other[: chars // 2]))
    assert all(0.05 < value < 0.8 for value in likeness_of(spark, pairs))


def test_an_insertion_changes_only_what_is_near(spark):
    line = words(1, 1500)
    blob = "".join(random.Random(2).choices("0123456789abcdef", k=9000))
    pairs = [(text, text[:50] + "inserted " + text[50:]) for text in (line, blob)]
    assert min(likeness_of(spark, pairs)) > 0.9


def test_equal_empty_and_unrelated_texts(spark):
    text = words(3, 40)
    assert likeness_of(spark, [(text, text), ("", None), (text, ""), ("abc", "xyz")]) == [1.0, 1.0, 0.0, 0.0]

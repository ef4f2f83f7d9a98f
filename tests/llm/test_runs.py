"""Runs of repeated words against a plain check of every stretch. The texts are made up for the tests."""

import random
import re

import pytest

from barflow.llm.runs import collapse_runs


def plain_runs(words, least_length=6, least_periods=4):
    """Every maximal stretch with its smallest period, by comparing words a period apart."""
    n, runs = len(words), []
    for period in range(1, n // least_periods + 1):
        equal = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                inside = words[start : start + length]
                smaller = any(inside[p:] == inside[:-p] for p in range(1, period))
                if length >= max(least_length, least_periods * period) and not smaller:
                    runs.append((start, length, period))
                start = None
    return sorted(runs, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    random.seed(5)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "x\ty\x0bz\xa0w " * 9, "one two " * 4 + "one", "é " * 5000]
    for size in (2, 3, 30):
        for _ in range(60):
            words = [random.choice("abcdefghijklmnopqrstuvwxyzABCD"[:size]) for _ in range(random.randrange(1, 90))]
            at, period, times = random.randrange(len(words)), random.randrange(1, 9), random.randrange(1, 9)
            words[at:at] = (words[at : at + period] * times)[: random.randrange(1, 70)]
            texts.append(" ".join(words))
    unit = [f"w{i}" for i in range(700)]
    return texts + [" ".join(["start", *unit * 5, "end"]), " ".join((["a"] * 6 + ["b"]) * 6)]


def test_matches_plain_check(docs_of):
    texts = made_up_texts()
    rows = collapse_runs(docs_of(texts).selectExpr("*", "1 AS runs")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == want
        assert (row["n_words"], bytes(row["collapsed"]).decode()) == (len(words), plain_collapsed(words, want))


def test_repeated_rows_stay_and_an_empty_table_works(docs_of):
    docs = docs_of(["la la la la la la la"])
    assert [bytes(r["collapsed"]) for r in collapse_runs(docs.union(docs)).collect()] == [b"la", b"la"]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_too_few_periods_are_refused(docs_of):
    with pytest.raises(ValueError):
        collapse_runs(docs_of(["a"]), least_periods=2)

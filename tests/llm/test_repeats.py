"""Repeated passages against a plain scan of all windows. The texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm.repeats import byte_tokens, grouped_windows, repeated_windows, rolling_hash, without_repeats, word_tokens


def made_up_texts():
    random.seed(3)
    words = [random.choice(["ant", "bee", "cat", "é", "dog,"]) + str(random.randrange(40)) for _ in range(400)]
    base = " ".join(words)
    return [base[:900], None, "", base[300:1500], " \n\t ", base[:900], "x " * 300, "short", base[700:] + "\n" + base[:400], "y" * 20_000]


def expected(texts, width, split, same_document):
    seen, result = set(), []
    for text in texts:
        tokens, own = split(text or ""), []
        gone = [False] * len(tokens)
        for i in range(len(tokens) - width + 1):
            window = tuple(tokens[i : i + width])
            if window in seen:
                gone[i : i + width] = [True] * width
            (seen.add if same_document else own.append)(window)
        seen.update(own)
        result.append([t for t, g in zip(tokens, gone, strict=True) if not g])
    return result


@pytest.mark.parametrize("kind", ["words", "bytes"])
def test_matches_plain_scan(docs_of, kind):
    texts = made_up_texts()
    if kind == "words":
        left = without_repeats(docs_of(texts), word_tokens, 20, 8, same_document=True, separator=b" ")
        want = [" ".join(t).encode() for t in expected(texts, 20, str.split, True)]
    else:
        left = without_repeats(docs_of(texts), byte_tokens, 50, 20, same_document=False, separator=b"")
        want = [bytes(t) for t in expected(texts, 50, lambda t: list(t.encode()), False)]
    assert [bytes(r["kept"]) for r in left.orderBy("doc_id").collect()] == want


def test_unchanged_texts_keep_their_white_space(docs_of):
    texts = ["one  two\n three", "  "]
    left = without_repeats(docs_of(texts), word_tokens, 20, 8, same_document=True, separator=None)
    assert [bytes(r["kept"]).decode() for r in left.orderBy("doc_id").collect()] == texts


def test_empty_table(docs_of):
    assert without_repeats(docs_of(["a"]).limit(0), word_tokens, 20, 8, True, b" ").count() == 0


def test_windows_alike_in_half_their_hash_stay(docs_of):
    """Texts that share 19 of 20 words, and 32 bits of their windows' hashes, are still different."""
    shared = " ".join(f"common{i}" for i in range(19))
    texts = [f"{shared} own{i}" for i in range(300_000)]
    data = np.frombuffer(" ".join(texts).encode(), np.uint8)
    words = word_tokens(data, np.array([0, len(data)]))[0]
    halves = rolling_hash(words, 20)[::20] >> np.uint64(32)
    order = np.argsort(halves, kind="stable")
    alike = np.flatnonzero(np.diff(halves[order]) == 0)
    assert len(alike)
    for at in alike[:2]:
        pair = [texts[i] for i in order[at : at + 2]]
        left = without_repeats(docs_of(pair), word_tokens, 20, 8, same_document=True, separator=b" ")
        assert [bytes(r["kept"]).decode() for r in left.orderBy("doc_id").collect()] == pair


def test_a_passage_in_all_documents_is_spread_over_groups(docs_of):
    passage = " ".join(f"common{i}" for i in range(19))
    docs = docs_of([f"{passage} own{i % 4000}" for i in range(8000)]).select("doc_id", "text")
    rows = grouped_windows(docs, word_tokens, 20, 8, True, chars_per_group=50_000)
    sizes = [r["n"] for r in rows.groupBy("group").agg(F.sum(F.abs("windows")).alias("n")).collect()]
    assert max(sizes) < sum(sizes) / 4
    repeats = repeated_windows(docs, word_tokens, 20, 8, True, chars_per_group=50_000).collect()
    assert sorted(r["doc_id"] for r in repeats) == list(range(4000, 8000))


def test_equal_rows_lose_only_what_repeats(docs_of):
    text = " ".join(f"w{i}" for i in range(60))
    docs = docs_of([text, f"{text} {text}"]).withColumn("kept", F.lit(1))
    left = without_repeats(docs.union(docs), word_tokens, 20, 8, same_document=True, separator=b" ")
    assert [(r["doc_id"], r["n_removed"]) for r in left.orderBy("doc_id").collect()] == [(0, 0), (0, 0), (1, 120), (1, 120)]


@pytest.mark.parametrize("same_document, removed", [(True, {0, 30}), (False, {0})])
def test_two_texts_with_one_id(docs_of, same_document, removed):
    """The passage both hold goes from the second one, in the order of their keys, and only within one document's reach."""
    shared = " ".join(f"w{i}" for i in range(30))
    docs = docs_of([f"{shared} short", f"other words first {shared} and a much longer end"]).withColumn("doc_id", F.lit(7).cast("long"))
    left = without_repeats(docs, word_tokens, 20, 8, same_document=same_document, separator=b" ")
    assert {r["n_removed"] for r in left.collect()} == removed

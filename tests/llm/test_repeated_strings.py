"""Byte strings of earlier documents, against a plain scan of all strings. The texts are made up for the tests."""

import random

import pyarrow as pa
import pytest

from barflow.llm.repeated_strings import _Block, _questions, cut_repeated_strings


def plain_scan(docs, width=50):
    """What is left of each ``(id, text)``, and how many runs of bytes went."""
    result = []
    for own, text in docs:
        data = (text or "").encode()
        earlier = set()
        for other, held in docs:
            if own is not None and other is not None and other < own:
                earlier |= {(held or "").encode()[i : i + width] for i in range(len((held or "").encode()) - width + 1)}
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            if data[i : i + width] in earlier:
                gone[i : i + width] = [True] * width
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((own, bytes(b for b, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), spans))
    return result


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 1500, "group_bytes": 900}])
def test_matches_plain_scan(docs_of, sizes):
    random.seed(5)
    base = " ".join(random.choice(["ant", "bee", "é", "dog,"]) + str(random.randrange(40)) for _ in range(250))
    edited = base[:300] + "!" + base[301:620] + "?" + base[640:]
    texts = [base[:900], None, "", edited, base[:900], "y" * 700, "short", base[500:] + base[:200], "z" + "y" * 60 + base[333:390]]
    ids = [3, 1, 2, 9, 5, 6, None, 9, 8]
    texts, ids = texts + [base[:900], base[100:400]], ids + [3, None]
    docs = docs_of(texts).sparkSession.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    left = cut_repeated_strings(docs, **sizes).select("doc_id", "kept", "n_bytes", "n_removed", "n_spans").collect()

    def order(row):
        return row[0] is None, row[0] or 0, row[1:]

    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in left), key=order) == sorted(plain_scan(list(zip(ids, texts, strict=True))), key=order)


def test_sends_less_than_the_text_holds():
    """A hash for each string would take eight times the room of the text."""
    random.seed(6)
    text = "".join(random.choice("abcdefghij klmnop") for _ in range(200_000))
    docs = pa.table({"doc_id": [1], "text": [text]})
    asked, _ = _Block(docs, 50, 20, 4).run_questions()
    sent = sum(len(pa.compress(a.as_py(), "lz4", asbytes=True)) for a in _questions(0, *asked)["asked"])
    assert sent < len(text)

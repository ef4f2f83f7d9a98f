"""Quality, licences, mixing, packing and fingerprints on small made-up texts."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from barflow.llm import fingerprints, licenses, mixing, packing, quality
from barflow.llm.queries import token_ranks

TEXTS = ["Under the MIT-License: under  the mit license!", None, "", "SPDX-License-Identifier: (GPL-2.0-only OR Apache-2.0) AND MIT",
         "Apache License, Version 2.0 and CC BY-NC", "plain text  with   spaces \n\n and émigré ", "x" * 9_000, "a b " * 4_000]


def test_license_labels(docs_of):
    rows = licenses.scan_licenses(docs_of(TEXTS)).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"]) for r in rows[:3]] == [(2, 0, 4), (0, None, None), (0, None, None)]
    assert rows[3]["labels"] == "apache-2.0,gpl-2.0-only,mit" and rows[3]["permitted"]
    assert (rows[4]["base_labels"], rows[4]["n_base"]) == ("apache-2,cc-by-nc", 2)


def test_license_expressions():
    allowed = frozenset({"mit", "gpl-2.0"})
    assert licenses.evaluate("MIT AND (BSD OR GPL-2.0 WITH classpath)", allowed) == (["mit", "bsd", "gpl-2.0"], True)
    assert licenses.evaluate("BSD AND MIT OR", allowed) == (["bsd", "mit"], False)
    assert licenses.evaluate("*/", allowed) == ([], None)
    assert licenses.evaluate("MIT AND (", allowed) == licenses.evaluate("MIT WITH (A OR B)", allowed) == (["mit"], True)
    assert licenses.evaluate("MIT, see file.", allowed) == licenses.evaluate("MIT OR (", allowed) == (["mit"], True)
    assert licenses.evaluate("GPL-2.0 OR A WITH GPL-2.0", allowed)[0] == ["gpl-2.0", "a"]


def test_packing_keeps_every_token(docs_of):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs_of(TEXTS), token_ranks(), 64).collect()
    for doc_id, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["piece"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(p["length"] == 64 for p in own[1:])
        assert all(p["ids_crc32"] == zlib.crc32(bytes(p["ids"])) for p in own)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 64


def test_mix_meets_targets(docs_of):
    random.seed(1)
    sources = [random.choice(["a", "a", "a", "b", None]) for _ in range(300)]
    docs = docs_of(["w " * random.randrange(40) for _ in sources], sources)
    rows = mixing.mix_sources(docs, mixing.word_count(F.col("text")), F.lit(1.0)).collect()
    total = sum(r["size"] for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * own[0]["source_size"] and all(r["taken"] <= 3 * r["size"] for r in own)
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - total) < 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_quality_on_held_out_documents(docs_of, spark):
    random.seed(2)
    good = [" ".join(random.choice(["the", "river", "runs", "slowly", "past", "old", "mills"]) for _ in range(60)) for _ in range(200)]
    bad = [" ".join(random.choice(["BUY!!", "$$$", "click", "###", "now!!!"]) for _ in range(60)) for _ in range(200)]
    docs = docs_of([*good, *bad, None])
    labels = spark.createDataFrame([(i, int(i < 200), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    model = quality.train_on_labels(docs, labels)
    rows = quality.score_quality(docs, model, "p").where(quality.held_out(F.col("doc_id"))).collect()
    known = [r for r in rows if r["doc_id"] < 400]
    assert np.mean([(r["p"] >= 0.3) == (r["doc_id"] < 200) for r in known]) > 0.95
    untrained = quality.train_on_labels(docs, labels.limit(0))
    assert {r["p"] for r in quality.score_quality(docs, untrained, "p").collect()} == {0.5}


def test_peeled_digests_are_the_difference(docs_of):
    lines = [f"line {i} of the made-up page\n" for i in range(300)]
    texts = ["".join(lines), "".join(lines[5:]), "".join(lines[:150]), None, "", "same", "same"]
    rows = fingerprints.compare_versions(docs_of(texts)).orderBy("doc_id").collect()
    assert rows[1]["near_next"] == 295 / 300 and rows[2]["near_next"] == 145 / 300
    assert rows[4]["near_next"] == 1.0 and rows[6]["near_next"] == 1.0
    assert rows[5]["fingerprint"] == rows[6]["fingerprint"] != rows[4]["fingerprint"]

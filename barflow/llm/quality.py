"""Scores text quality by how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad.  A text that the good dictionary compresses better reads
like the good ones.  The difference of the two compressed sizes, normalised by
their sum, is calibrated to a probability together with the better of the two
ratios, which tells endless repetition from prose.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.words import freed

DICTIONARY_BYTES = 112_640
LEVEL = 3


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by the checksum of their id: never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the weights that turn compressed sizes into a probability of good quality."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d))
                for d in (self.good, self.bad)]

    def scores(self, texts: list[bytes], compressors: list[zstandard.ZstdCompressor] | None = None) -> np.ndarray:
        good, bad = compressors or self.compressors()
        sizes = np.array([(len(t), len(good.compress(t)), len(bad.compress(t))) for t in texts], float).reshape(-1, 3)
        return 1.0 / (1.0 + np.exp(-np.clip(_features(sizes) @ np.array(self.weights), -30, 30)))


def _features(sizes: np.ndarray) -> np.ndarray:
    """Bias, size difference, better ratio, and the difference again for texts long enough to trust it."""
    length, good, bad = sizes.T
    difference = 10 * np.clip((bad - good) / (bad + good), -0.25, 0.25)
    ratio = np.log(np.clip(np.minimum(good, bad) / (length + 1), 0.02, 0.45))
    return np.column_stack([np.ones(len(sizes)), difference, ratio, difference * np.minimum(1, length / 500)])


def fit_classifier(texts: list[bytes], is_good: list[bool], shares: dict[bool, float]) -> CompressionClassifier:
    """Trains the dictionaries on every other text of each class and calibrates on the rest.

    ``shares`` are the classes' shares among all labelled rows; calibration
    weighs its rows accordingly.  With one class only, every text scores that
    class's certainty; without labels, 0.5.
    """
    by_class = {c: [t for t, g in zip(texts, is_good, strict=True) if g == c] for c in (True, False)}
    if min(map(len, by_class.values())) < 2:
        bias = (len(by_class[True]) > 0) - (len(by_class[False]) > 0)
        return CompressionClassifier(b"", b"", (30.0 * bias, 0.0, 0.0, 0.0))
    model = CompressionClassifier(_dictionary(by_class[True][::2]), _dictionary(by_class[False][::2]), ())
    good, bad = model.compressors()
    rows, target, row_weight = [], [], []
    for label, members in by_class.items():
        rest = members[1::2]
        rows += [(len(t), len(good.compress(t)), len(bad.compress(t))) for t in rest]
        target += [float(label)] * len(rest)
        row_weight += [shares[label] / len(rest)] * len(rest)
    x, y, w = _features(np.array(rows, float)), np.array(target), np.array(row_weight) * len(rows)
    weights, ridge = np.zeros(x.shape[1]), 0.01 * np.eye(x.shape[1])
    for _ in range(50):  # Newton steps of a ridge logistic regression
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (w * (p - y)) + ridge @ weights)
        weights -= step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return CompressionClassifier(model.good, model.bad, tuple(map(float, weights)))


def train_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = 4_000,
                    max_text_chars: int = 20_000) -> CompressionClassifier:
    """Fits a classifier on a bounded sample of labelled documents that are not held out.

    At most ``per_class`` rows of each class, picked by a hash of their id,
    are read; longer texts than ``max_text_chars`` are not used for fitting.
    So the driver holds at most 2 * ``per_class`` * ``max_text_chars``
    characters.  Rows with a null id, label or text are skipped.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    counts = {bool(r["quality"]): r["count"] for r in known.groupBy("quality").count().collect()}
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for q in (0, 1)]
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    texts = docs.where(F.length("text") <= max_text_chars).select("doc_id", "text").join(sample, "doc_id")
    rows = sorted(((r["doc_id"], r["text"], bool(r["quality"])) for r in texts.collect()),
                  key=lambda r: (zlib.crc32(str(r[0]).encode()), r))
    total = max(1, sum(counts.values()))
    return fit_classifier([t.encode() for _, t, _ in rows], [g for *_, g in rows],
                          {c: counts.get(c, 0) / total for c in (True, False)})


def score_quality(docs: DataFrame, model: CompressionClassifier, column: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with the probability that ``text`` is of good quality.

    Whole texts are compressed; a null text counts as empty and gets a score too.
    """
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for texts in freed(columns):
            yield pa.array(model.scores([(t.as_py() or "").encode() for t in texts], compressors), pa.float64())

    return docs.withColumn(column, F.arrow_udf(score, "double")("text"))

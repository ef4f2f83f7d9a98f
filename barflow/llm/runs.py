"""Finds runs: stretches of words that repeat with a fixed period, as loops of generated or scraped text do.

The dictionary of basic factors names every stretch of 1, 2, 4, ... words, so
that equal stretches of one text have equal names.  If a stretch occurs again
within twice its length, it may belong to a run whose period is the distance.
Places in a row with the same distance are one arithmetic progression, and it
spans the whole run.  A period is read off at the shortest stretch that is not
shorter than the period: there the next occurrence is exactly one period
away, so no multiple of it is found and each run comes up once.

Stretches that occur once in a text cannot be part of longer ones that recur.
They are dropped, so texts without loops cost little beyond their first words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.words import hash_words, text_blocks

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
FOUND = pa.struct([("runs", RUNS), ("n_words", pa.int64()), ("collapsed", pa.binary())])
FOUND_SQL = "struct<runs: array<struct<start: long, length: long, period: long>>, n_words: long, collapsed: binary>"


def next_equal(names: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New names from 0 for equal ``names``, and how far the next equal one is (0: none).  ``places`` ascend."""
    order = np.argsort(names, kind="stable")
    same = names[order][1:] == names[order][:-1]
    fresh = np.empty(len(names), np.int64)
    fresh[order] = np.concatenate([[0], np.cumsum(~same)])
    ahead = np.zeros(len(names), np.int64)
    ahead[order[:-1]] = np.where(same, np.diff(places[order]), 0)
    return fresh, ahead


def periodic_runs(words: np.ndarray, text_of: np.ndarray, least_length: int, least_periods: int) -> np.ndarray:
    """All maximal runs as rows of first word, length and smallest period, ordered by these.

    ``words`` are hashes or ids of the words of several texts, one text after
    the other, and ``text_of`` says which text each belongs to.  Runs stay in one
    text and have ``least_length`` words and ``least_periods`` (2 at least; 3 or more with
    periods of any length) periods.
    """
    found = [np.zeros((0, 3), np.int64)]
    places = np.arange(len(words))
    _, names = np.unique(words, return_inverse=True)
    names = names + text_of * (len(words) + 1)
    length = 1
    while len(places):
        names, ahead = next_equal(names, places)
        near = (ahead > length // 2) & (ahead <= length)
        at, period = places[near], ahead[near]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(period) != 0)])) if len(at) else at
        steps = np.diff(np.append(first, len(at)))
        run = np.stack([at[first], steps - 1 + period[first] + length, period[first]], axis=1)
        found.append(run[(run[:, 1] >= least_length) & (run[:, 1] >= least_periods * run[:, 2])])

        recurring = np.bincount(names)[names] > 1
        places, names = places[recurring], names[recurring]
        follower = np.searchsorted(places, places + length)
        joined = follower < len(places)
        joined[joined] = places[follower[joined]] == places[joined] + length
        follower = follower[joined]
        same_text = text_of[places[joined]] == text_of[places[follower]]
        names = names[joined][same_text] * (len(words) + 1) + names[follower][same_text]
        places = places[joined][same_text]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4) -> DataFrame:
    """All rows of ``docs`` with ``runs`` (``start, length, period`` by start, then period), ``n_words`` and ``collapsed``.

    Words are what stands between ASCII white space, numbered from 0.
    ``collapsed`` is the text without what repeats: of each run only the first
    period stays, unless another run drops it too; words are joined by one space, as UTF-8.
    Null and empty texts have no words, no runs and an empty ``collapsed``.
    Columns of ``docs`` with these three names are replaced.  Each row stands alone, so
    repeated rows all stay.  ``least_periods`` must be 3 or more.
    """
    if least_periods < 3:
        raise ValueError("runs are told apart from chance repeats only from three periods on")

    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = [_collapsed(data, offsets, least_length, least_periods) for _, data, offsets in text_blocks(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], FOUND)

    rows = docs.withColumn("_found", F.arrow_udf(find, FOUND_SQL)("text"))
    others = [c for c in docs.columns if c not in ("runs", "n_words", "collapsed")]
    return rows.select(*others, "_found.*")


def _collapsed(data: np.ndarray, offsets: np.ndarray, least_length: int, least_periods: int) -> pa.Array:
    """What ``collapse_runs`` adds, for one block of texts."""
    words, starts, ends, firsts = hash_words(data, offsets, lower=False)
    counts = np.diff(firsts)
    runs = periodic_runs(words, np.repeat(np.arange(len(counts)), counts), least_length, least_periods)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    bounds = np.searchsorted(runs[:, 0], firsts)
    begins = np.repeat(firsts[:-1], np.diff(bounds))
    listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begins), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUNS.value_type)))

    lengths = (ends - starts + 1)[kept]  # each word with the space after it
    stops = np.cumsum(lengths)
    source = np.repeat(starts[kept] - (stops - lengths), lengths) + np.arange(int(lengths.sum()))
    text = np.append(data, np.uint8(32))[source]
    text[stops - 1] = 32
    kept_before = np.concatenate([[0], np.cumsum(kept)])[firsts]
    cuts = np.concatenate([[0], stops])[kept_before]
    blob = text.tobytes()
    collapsed = [blob[a : max(a, b - 1)] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.StructArray.from_arrays([listed, pa.array(counts), pa.array(collapsed, pa.binary())], fields=list(FOUND))

"""Finds passages of a fixed length that also occur earlier in a corpus.

Texts are read as tokens (words or bytes).  Every window of ``width`` tokens
holds a marker: the shorter run of tokens with the smallest hash in it.  Equal
windows have equal markers, so consecutive windows with one marker travel
together, and all windows with a marker meet in one group, where the earliest
occurrence of each is known.  Windows that repeat within one block of
documents are settled there, so a passage in very many documents reaches its
group about once a block.  The windows that join such a passage to each
document's own text all differ, though.  Markers with very many windows are
therefore found on a sample, and their windows are grouped by their own hashes:
equal ones still meet, whatever the sample holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.words import BASE, BLOCK_BYTES, freed, hash_words, mix, text_blocks

Tokens = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
#: Bytes of text whose repeats are settled together before anything is sent.
MARKING_BYTES = 1 << 21
#: One document in so many is looked at to find frequent markers.
SAMPLED = 64
OFFSET_BITS = np.uint64(63)
ROWS_SCHEMA = "meeting long, doc_id long, start long, windows long, hashes array<long>"
#: Low bits of ``start`` that hold the place in a text; the bits above tell texts with one ``doc_id`` apart.
PLACE_BITS = 32


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Words as they stand: hashes, first bytes, end bytes, and each text's first word.

    A few texts are hashed at a time, since hashing takes many times the memory of a text.
    """
    parts, at, known = [], 0, 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        begin = offsets[at]
        hashes, starts, ends, firsts = hash_words(data[begin : offsets[end]], offsets[at : end + 1] - begin, lower=False)
        parts.append((hashes, starts + begin, ends + begin, firsts[:-1] + known))
        at, known = end, known + len(hashes)
    parts.append((np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.array([known])))
    hashes, starts, ends, firsts = (np.concatenate(column) for column in zip(*parts, strict=True))
    return hashes, starts, ends, firsts


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Single bytes as tokens."""
    places = np.arange(len(data))
    return data.astype(np.uint64) + np.uint64(1), places, places + 1, offsets


def rolling_hash(tokens: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` tokens, built from runs of powers of two."""
    total, covered, power = None, 0, np.uint64(BASE)
    run, length = tokens, 1
    with np.errstate(over="ignore"):
        while True:
            if width & length:
                count = max(0, len(tokens) - covered - length + 1)
                total = run[:count] if total is None else total[:count] * power + run[covered : covered + count]
                covered += length
            if covered == width:
                return mix(total)
            count = max(0, len(run) - length)
            run, power, length = run[:count] * power + run[length : length + count], power * power, 2 * length


def _spans(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive windows of one document."""
    new = np.ones(len(start), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(start)))


def text_key(text: Column) -> Column:
    """31 bits of a text's hash, above the place bits."""
    return F.shiftleft(F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND((1 << 31) - 1), PLACE_BITS)


def _later(owner: np.ndarray, start: np.ndarray, earliest: np.ndarray, same_document: bool) -> np.ndarray:
    """Which windows come after the earliest equal one.  Equal rows hold the same windows, not each other's copies."""
    later = owner > owner[earliest]
    return later | (owner == owner[earliest]) & (start > start[earliest]) if same_document else later


def _marked_rows(block: tuple, ids: np.ndarray, keys: np.ndarray, tokenize: Callable, width: int, marker: int, same_document: bool,
                 frequent: np.ndarray) -> pa.RecordBatch:
    """Runs of windows with what they meet by: the marker or, if that is ``frequent``, the window's own hash."""
    _, data, offsets = block
    tokens, _, _, firsts = tokenize(data, offsets)
    counts = np.maximum(0, np.diff(firsts) - width + 1)
    doc = np.repeat(np.arange(len(ids)), counts)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.repeat(firsts[:-1], counts) + start
    start += keys[doc]
    whole = rolling_hash(tokens, width)[place]
    short = rolling_hash(tokens, marker) & ~OFFSET_BITS
    reach = width - marker + 1
    smallest = np.full(max(0, len(short) - reach + 1), ~np.uint64(0))
    for offset in range(reach):
        np.minimum(smallest, short[offset : offset + len(smallest)] | np.uint64(63 - offset), out=smallest)
    smallest = smallest[place]
    at = place + 63 - (smallest & OFFSET_BITS).astype(np.int64)

    order = np.lexsort((start, ids[doc], whole))
    head = np.ones(len(order), bool)
    head[1:] = whole[order][1:] != whole[order][:-1]
    earliest = np.zeros(len(order), np.int64)
    earliest[order] = order[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(order) else order
    settled = np.zeros(len(order), bool)
    settled[order] = _later(ids[doc], start, earliest, same_document)[order]

    known = np.flatnonzero(settled)
    first, length = _spans(doc[known], start[known])
    asked = np.flatnonzero(~settled)
    new = np.ones(len(asked), bool)
    new[1:] = (np.diff(asked) != 1) | (np.diff(at[asked]) != 0) | (np.diff(doc[asked]) != 0)
    meeting = smallest[asked] & ~OFFSET_BITS
    if len(frequent):
        alone = np.isin(meeting, frequent)
        meeting[alone] = whole[asked][alone]
        new |= alone
    run = np.flatnonzero(new)
    head_of = np.concatenate([known[first], asked[run]])
    hashes = pa.ListArray.from_arrays(
        np.concatenate([np.zeros(len(first), np.int32), np.append(run, len(asked)).astype(np.int32)]),
        pa.array(whole[asked].view(np.int64)))
    anywhere = whole[known[first]] + ids[doc[known[first]]].astype(np.uint64)  # nothing is left to look up
    lengths = np.concatenate([length, np.diff(np.append(run, len(asked)))])
    lengths[len(first):] *= -1  # still to be looked up
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([anywhere, meeting[run]]).view(np.int64)), pa.array(ids[doc[head_of]]), pa.array(start[head_of]), pa.array(lengths), hashes],
        names=["meeting", "doc_id", "start", "windows", "hashes"])


def _settle(table: pa.Table, same_document: bool) -> pa.Table:
    """The windows of one group that occur earlier, as runs."""
    names = ["doc_id", "start", "windows"]
    doc, start, windows = (table[c].to_numpy() for c in names)
    asked = windows < 0
    lengths = np.where(asked, -windows, 0)
    row = np.repeat(np.arange(len(doc)), lengths)
    hashes = table["hashes"].combine_chunks().flatten().to_numpy()
    place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    owner = doc[row]
    order = np.lexsort((place, owner, hashes))
    head = np.ones(len(order), bool)
    head[1:] = hashes[order][1:] != hashes[order][:-1]
    earliest = np.zeros(len(order), np.int64)
    earliest[order] = order[np.flatnonzero(head)[np.cumsum(head) - 1]] if len(order) else order
    found = np.flatnonzero(_later(owner, place, earliest, same_document))
    first, length = _spans(owner[found], place[found])
    return pa.table([np.concatenate([doc[~asked], owner[found][first]]), np.concatenate([start[~asked], place[found][first]]),
                     np.concatenate([windows[~asked], length])], names=names)


def grouped_windows(docs: DataFrame, tokenize: Callable, width: int, marker: int, same_document: bool,
                    chars_per_group: int) -> DataFrame:
    """Runs of windows with the ``group`` in which they meet all equal ones: ``group, doc_id, start, windows, hashes``."""
    groups = 1 + (docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0) // chars_per_group

    def marked(rows: DataFrame, frequent: np.ndarray) -> DataFrame:
        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in freed(batches):
                ids, keys = (batch.column(i).to_numpy() for i in (0, 2))
                for block in text_blocks(batch.column(1), MARKING_BYTES):
                    own = slice(block[0], block[0] + len(block[2]) - 1)
                    yield _marked_rows(block, ids[own], keys[own], tokenize, width, marker, same_document, frequent)
        return rows.select("doc_id", "text", text_key(F.col("text"))).mapInArrow(mark, ROWS_SCHEMA)

    frequent = np.zeros(0, np.int64)
    if groups > 1:
        sample = marked(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0), frequent).where("windows < 0")
        counts = sample.groupBy("meeting").agg(F.sum(-F.col("windows")).alias("n"))
        often = counts.where(F.col("n") * SAMPLED > chars_per_group // 10).select("meeting").collect()
        frequent = np.array([row[0] for row in often], np.int64)
    return marked(docs, frequent.view(np.uint64)).select(
        F.pmod(F.xxhash64("meeting"), F.lit(groups)).alias("group"), "doc_id", "start", "windows", "hashes")


def repeated_windows(docs: DataFrame, tokenize: Callable, width: int, marker: int, same_document: bool,
                     chars_per_group: int = 10_000_000) -> DataFrame:
    """Runs of windows that start earlier too: ``doc_id, start, windows``.

    Earlier means in a document with a smaller id or, with ``same_document``,
    also at an earlier start in the same one.  Rows without an id take no part.
    Equal rows count as one document.  ``start`` has the text's ``text_key`` above its
    ``PLACE_BITS``; different texts with one id follow each other in the order of that key.
    """
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    rows = grouped_windows(known, tokenize, width, marker, same_document, chars_per_group)

    def settle(table: pa.Table) -> pa.Table:
        return _settle(table, same_document)

    return rows.groupBy("group").applyInArrow(settle, "doc_id long, start long, windows long")


CUT = pa.struct([("kept", pa.binary()), ("n_tokens", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def cut_repeats(docs: DataFrame, tokenize: Callable, width: int, marker: int, same_document: bool,
                separator: bytes | None) -> DataFrame:
    """All rows of ``docs`` as they are, with ``_cut``: ``kept`` (the bytes left), ``n_tokens``, ``n_removed``, ``n_spans``.

    Every token inside a repeated window goes.  Kept tokens are joined by
    ``separator``; with None, a text that loses nothing stays as it is, and
    only the bytes from a removed token to the next kept one are cut.  Null texts
    have no tokens; rows without an id lose nothing and take nothing from others.
    Equal rows lose the same and each keep what is new in them.
    """
    repeats = repeated_windows(docs, tokenize, width, marker, same_document)
    place = F.col("start").bitwiseAND((1 << PLACE_BITS) - 1).alias("start")
    repeats = repeats.groupBy(F.col("doc_id").alias("_id"), (F.col("start") - place).alias("_key")).agg(
        F.collect_list(F.struct(place, "windows")).alias("_repeats"))
    same_text = (docs["doc_id"] == repeats["_id"]) & (text_key(docs["text"]) == repeats["_key"])
    rows = docs.join(repeats, same_text, "left").drop("_id", "_key")

    def cut_text(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, runs: pa.Scalar) -> dict:
        change = np.zeros(len(starts) + 1, np.int64)
        if runs.is_valid:
            first, windows = (runs.values.field(n).to_numpy() for n in (0, 1))
            np.add.at(change, first, 1)
            np.add.at(change, first + windows + width - 1, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        if separator is None:
            loss = np.zeros(len(text) + 1, np.int64)
            np.add.at(loss, starts[gone], 1)
            np.add.at(loss, np.append(starts, len(text))[1:][gone], -1)
            kept = text[np.cumsum(loss[:-1]) == 0].tobytes()
        else:
            kept = separator.join(text[s:e].tobytes() for s, e in zip(starts[~gone], ends[~gone], strict=True))
        return {"kept": kept, "n_tokens": len(gone), "n_removed": int(gone.sum()), "n_spans": spans}

    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in freed(columns):
            results = []
            for at, data, offsets in text_blocks(texts):
                _, starts, ends, firsts = tokenize(data, offsets)
                for i, (begin, end) in enumerate(zip(firsts[:-1], firsts[1:], strict=True)):
                    results.append(cut_text(
                        data[offsets[i] : offsets[i + 1]], starts[begin:end] - offsets[i], ends[begin:end] - offsets[i], runs[at + i]))
            yield pa.array(results, CUT)

    done = F.arrow_udf(cut, "kept binary, n_tokens long, n_removed long, n_spans long")("text", "_repeats")
    return rows.select(*[rows[c] for c in docs.columns], done.alias("_cut"))


def without_repeats(docs: DataFrame, tokenize: Callable, width: int, marker: int, same_document: bool,
                    separator: bytes | None) -> DataFrame:
    """``cut_repeats`` with its results as columns, which replace those of ``docs`` with their names."""
    others = [c for c in docs.columns if c not in CUT.names]
    return cut_repeats(docs, tokenize, width, marker, same_document, separator).select(*others, "_cut.*")

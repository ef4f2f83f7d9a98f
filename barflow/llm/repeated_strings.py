"""Cuts byte strings of a fixed length that documents with smaller ids hold too.

A corpus has about as many strings as bytes, so sending a hash for each takes
several times the room of the texts.  Most strings are settled in runs instead:
every string holds a marker, the shorter string with the smallest hash in it,
and consecutive strings with one marker form a run.  First whole runs are compared.
A run that also stands in an earlier document is repeated in full, and a run
whose marker stands nowhere else holds nothing repeated.  Only the strings of the other runs, at
the edges of repeated passages, are then compared one by one.

Documents are dealt to blocks by their ids.  A block asks about its runs or
strings in a fixed order, so an answer is one bit for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.repeats import OFFSET_BITS, rolling_hash
from barflow.llm.words import mix, text_blocks

BLOCK_BYTES = 1 << 21
GROUP_BYTES = 20_000_000
#: So many places are hashed at a time, which fit a processor's cache.
PIECE = 1 << 14
ASKED = "meeting long, block long, asked binary"
ANSWERED = "block long, meeting long, single boolean, copied binary, open binary"
COLUMNS = ["kept", "n_bytes", "n_removed", "n_spans"]


def _packed(*columns: np.ndarray) -> bytes:
    """The columns' first bytes, second bytes and so on, which leaves the bytes that are 0 next to each other."""
    return b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)


def _unpacked(data: bytes, *types: type) -> list[np.ndarray]:
    sizes = [np.dtype(t).itemsize for t in types]
    rows = np.frombuffer(data, np.uint8).reshape(sum(sizes), -1)
    ends = np.cumsum(sizes)
    return [np.ascontiguousarray(rows[e - s : e].T).view(t).ravel() for t, s, e in zip(types, sizes, ends, strict=True)]


def _questions(block: int, keys: np.ndarray, markers: np.ndarray, ids: np.ndarray, meeting: np.ndarray) -> pa.Table:
    """One row for each place where keys meet those of other blocks."""
    order = np.argsort(meeting, kind="stable")
    places, first = np.unique(meeting[order], return_index=True)
    asked = [_packed(keys[part], markers[part], np.diff(ids[part], prepend=0)) for part in np.split(order, first[1:])] if len(order) else []
    return pa.table([pa.array(places.astype(np.int64)), pa.array(np.full(len(places), block)), pa.array(asked, pa.binary())],
                    names=["meeting", "block", "asked"])


def _answers(asked: pa.Table, single: bool) -> pa.Table:
    """For each key a bit that tells whether an earlier document has it, and one for first keys that share their marker."""
    parts = [_unpacked(a.as_buffer(), np.uint64, np.uint32, np.int64) for a in asked["asked"]]
    keys, markers = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    ids = np.concatenate([np.cumsum(p[2]) for p in parts])
    order = np.lexsort((ids, keys))
    copied = np.zeros(len(keys), bool)
    copied[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    first = np.flatnonzero(~copied)
    _, which, counts = np.unique(markers[first], return_inverse=True, return_counts=True)
    shared = np.zeros(len(keys), bool)
    shared[first] = counts[which] > 1
    ends = np.cumsum([len(p[0]) for p in parts])[:-1]
    bits = [pa.array([np.packbits(b).tobytes() for b in np.split(flags, ends)], pa.binary()) for flags in (copied, shared)]
    return pa.table([asked["block"], asked["meeting"], pa.array([single] * len(parts)), *bits],
                    names=["block", "meeting", "single", "copied", "open"])


def _told(answers: pa.Table, single: bool, column: str, meeting: np.ndarray) -> np.ndarray:
    """The bits of the answers to ``_questions`` with the same ``meeting``, in the order of its keys."""
    rows = answers.filter(pc.equal(answers["single"], single)).sort_by("meeting")
    told = np.zeros(len(meeting), bool)
    if len(meeting):
        counts = np.unique(meeting, return_counts=True)[1]
        told[np.argsort(meeting, kind="stable")] = np.concatenate([
            np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=n) for bits, n in zip(rows[column], counts, strict=True)])
    return told


class _Block:
    """The texts of one block, by id, and the runs of strings in them."""

    def __init__(self, docs: pa.Table, width: int, marker: int, groups: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # the same at every reading
        self.width, self.groups = width, np.uint64(groups)
        self.parts = [*range(0, width - marker, marker), width - marker]
        _, self.data, self.offsets = next(text_blocks(self.docs["text"].combine_chunks(), 1 << 62))
        self.short, smallest = _marked(self.data, width, marker)
        whole = np.ones(len(smallest), bool)  # strings within one text
        for end in self.offsets[1:]:
            whole[max(0, end - width + 1) : end] = False
        for unknown in np.flatnonzero(self.docs["doc_id"].is_null().to_numpy()):
            whole[self.offsets[unknown] : self.offsets[unknown + 1]] = False
        new = np.ones(len(smallest), bool)
        new[1:] = (smallest[1:] != smallest[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        lengths = np.diff(np.append(first, len(smallest)))
        self.first, self.lengths = first[whole[first]], lengths[whole[first]]
        self.ids = self.docs["doc_id"].fill_null(0).to_numpy()[np.searchsorted(self.offsets, self.first, "right") - 1]
        self.markers = smallest[self.first] >> np.uint64(6)
        # A run is no longer than a string, so its first and last string hold all of it.
        self.runs = mix(self.hashes(self.first) + mix(self.hashes(self.first + self.lengths - 1) + self.lengths.astype(np.uint64)))

    def hashes(self, places: np.ndarray) -> np.ndarray:
        """Hashes of the strings at ``places``, from those of the shorter strings that cover them."""
        total = np.zeros(len(places), np.uint64)
        for part in self.parts:
            total = mix(total + self.short[places + part])
        return total

    def run_questions(self) -> tuple[np.ndarray, ...]:
        """Each different run once, where it comes first: keys, markers, ids, meeting places; and which of them each run is."""
        first, which = _firsts(self.runs)
        markers = self.markers[first]
        return (self.runs[first], (markers >> np.uint64(26)).astype(np.uint32), self.ids[first],
                (markers % self.groups).astype(np.int64)), which

    def judged_runs(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which runs stand in earlier documents, and which must be looked at string by string."""
        (_, _, ids, meeting), which = self.run_questions()
        gone = _told(answers, False, "copied", meeting)[which] | (self.ids > ids[which])
        return gone, _told(answers, False, "open", meeting)[which] & ~gone

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and ids of all strings in the chosen runs."""
        lengths = self.lengths[runs]
        return (np.repeat(self.first[runs] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum()),
                np.repeat(self.ids[runs], lengths))

    def string_questions(self, places: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """As ``run_questions``, for strings.  They meet by their own hashes, however frequent a marker is."""
        hashes = self.hashes(places)
        first, which = _firsts(hashes)
        keys = hashes[first]
        return (keys, np.zeros(len(keys), np.uint32), ids[first], (keys % self.groups).astype(np.int64)), which

    def repeated(self, answers: pa.Table) -> np.ndarray:
        """Which bytes are in strings that an earlier document holds."""
        gone, unsettled = self.judged_runs(answers)
        places, ids = self.strings(unsettled)
        (_, _, first_ids, meeting), which = self.string_questions(places, ids)
        alone = places[_told(answers, True, "copied", meeting)[which] | (ids > first_ids[which])]
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, np.concatenate([self.first[gone], alone]), 1)
        np.add.at(change, np.concatenate([(self.first + self.lengths)[gone], alone + 1]) + self.width - 1, -1)
        return np.cumsum(change[:-1]) > 0


def _marked(data: np.ndarray, width: int, marker: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings of ``marker`` bytes, and for each of ``width`` bytes the smallest in it.

    Its last six bits tell where it stands, so that they change with the place.
    """
    short, smallest = (np.empty(max(0, len(data) - size + 1), np.uint64) for size in (marker, width))
    reach = width - marker + 1
    for at in range(0, len(short), PIECE):
        short[at : at + PIECE] = rolling_hash(data[at : at + PIECE + marker - 1].astype(np.uint64) + np.uint64(1), marker)
    for at in range(0, len(smallest), PIECE):
        part = short[at : at + PIECE + reach - 1]
        best = part & ~OFFSET_BITS | np.arange(at, at + len(part)).astype(np.uint64) & OFFSET_BITS
        length = 1
        while 2 * length <= reach:
            best = np.minimum(best[:-length], best[length:])
            length *= 2
        count = len(part) - reach + 1
        smallest[at : at + PIECE] = np.minimum(best[:count], best[reach - length : reach - length + count])
    return short, smallest


def _firsts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key comes first, ascending, and for every key its place in that list."""
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(first)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return first[order], rank[which]


def cut_repeated_strings(docs: DataFrame, width: int = 50, marker: int = 20, block_bytes: int = BLOCK_BYTES,
                         group_bytes: int = GROUP_BYTES) -> DataFrame:
    """All rows of ``docs`` without the bytes in strings of ``width`` bytes that a document with a smaller id holds.

    Adds ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes).  Strings are
    judged on the texts as they came.  Null texts are empty; rows without an id lose nothing and take nothing.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks, groups = 1 + size // block_bytes, 1 + size // group_bytes
    others = [c for c in docs.columns if c not in COLUMNS]
    dealt = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    rows = docs.select(*others, F.pmod(dealt, F.lit(blocks)).alias("_block"))
    by_block = rows.groupBy("_block")

    def ask_runs(table: pa.Table) -> pa.Table:
        asked, _ = _Block(table, width, marker, groups).run_questions()
        return _questions(table["_block"][0].as_py(), *asked)

    def ask_strings(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table) or not len(answers):
            return pa.table([[], [], []], pa.schema([("meeting", pa.int64()), ("block", pa.int64()), ("asked", pa.binary())]))
        block = _Block(table, width, marker, groups)
        asked, _ = block.string_questions(*block.strings(block.judged_runs(answers)[1]))
        return _questions(table["_block"][0].as_py(), *asked)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, width, marker, groups)
        gone = block.repeated(answers)
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[heads] = gone[heads]
        lost, spans = (np.diff(np.append(0, np.cumsum(flags))[block.offsets]) for flags in (gone, begins))
        kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        result = block.docs.select(others)
        for name, values in zip(COLUMNS, (pa.array(kept, pa.binary()), np.diff(block.offsets), lost, spans), strict=True):
            result = result.append_column(name, pa.array(values))
        return result

    def answer_runs(asked: pa.Table) -> pa.Table:
        return _answers(asked, single=False)

    def answer_strings(asked: pa.Table) -> pa.Table:
        return _answers(asked, single=True)

    runs = by_block.applyInArrow(ask_runs, ASKED).groupBy("meeting").applyInArrow(answer_runs, ANSWERED)
    strings = by_block.cogroup(runs.groupBy("block")).applyInArrow(ask_strings, ASKED)
    answers = runs.union(strings.groupBy("meeting").applyInArrow(answer_strings, ANSWERED))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, f"{schema}, kept binary, n_bytes long, n_removed long, n_spans long")

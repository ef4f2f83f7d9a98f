"""Hashes of all words of many texts at once, straight from the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all bits (splitmix finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def freed(batches: Iterator) -> Iterator:
    """The same batches, or groups of columns.  Memory of earlier ones goes back to the system: Arrow would keep it, and workers live on."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``block_bytes``: first row, bytes, and the offsets of the texts in them.

    Null texts count as empty.  A text longer than a block is a block of its own.
    """
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(binary):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words between ASCII white space: their hashes, first bytes, end bytes, and the first word of each text.

    The last array has one more entry, the number of words.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~WHITE_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    stops = np.zeros(len(data) + 1, bool)
    stops[1:][inside] = True
    stops[:-1][inside & ~begins] = False
    ends = np.flatnonzero(stops)
    first_words = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, first_words
    lengths = ends - starts
    powers = np.full(int(lengths.max()), BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    places = np.flatnonzero(inside)
    values = (LOWER if lower else np.arange(256, dtype=np.uint8))[data[places]].astype(np.uint64) + np.uint64(1)
    values *= powers[places - np.repeat(starts, lengths)]
    hashes = np.add.reduceat(values, np.cumsum(lengths) - lengths)
    return mix(hashes + lengths.astype(np.uint64)), starts, ends, first_words


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(BASE) + words[i : i + count]
    return mix(total)

"""Byte-level BPE token ids for whole texts, fast enough for corpus-sized inputs.

Corpora repeat their words, so ids are kept per space-separated word and
joined.  That is exact: the vocabulary's split pattern always starts a new
piece at a space followed by a non-space character, so the text may be cut
there without changing any id.
"""

from __future__ import annotations

import base64
import re
from array import array

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOSE_SPACE = re.compile(r" (?:\s|$)")
END_OF_TEXT = "<|endoftext|>"
WORD_START = re.compile(r" (?=\S)")


class WordEncoder(dict):
    """Maps a word (taken with a space before it) to its ids as native 32-bit integers.

    At most ``max_words`` words are kept; later words are encoded each time.
    """

    def __init__(self, ranks_file: str, max_words: int = 150_000):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = array("I", [len(ranks)]).tobytes()
        self.max_words = max_words

    def __missing__(self, word: str) -> bytes:
        ids = self.piece(" " + word)
        if len(self) < self.max_words and len(word) < 40:
            self[word] = ids
        return ids

    def piece(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as consecutive 32-bit integers."""
        words = WORD_START.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        return self.piece(words[0]) + b"".join(map(self.__getitem__, words[1:]))

    def encode_marked(self, text: str) -> bytes:
        """As ``encode``, but where ``END_OF_TEXT`` is spelled out it gets its own id, the one after all ranks."""
        if END_OF_TEXT not in text:
            return self.encode(text)
        return self.end_of_text.join(self.encode(part) if part else b"" for part in text.split(END_OF_TEXT))


_encoders: dict[str, WordEncoder] = {}


def encoder(ranks_file: str) -> WordEncoder:
    """One encoder per worker process and file, so its words serve all of the worker's tasks."""
    if ranks_file not in _encoders:
        _encoders[ranks_file] = WordEncoder(ranks_file)
    return _encoders[ranks_file]

"""Token ids of whole texts with the work for repeated words done once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

#: A space always starts a new piece of the split pattern if a visible character follows it.
_SPACES = re.compile(r" (?!\S)")


class TokenCache(dict):
    """Keeps the ids, as 32-bit little-endian bytes, of up to ``max_words`` words.

    ``encode`` turns a text into ids. It must treat a text as if it were cut
    before every space that a visible character follows, as the byte-level
    vocabularies do. Once full, the cache starts afresh."""

    def __init__(self, encode: Callable[[str], Iterable[int]], max_words: int = 700_000):
        super().__init__()
        self.encode, self.max_words = encode, max_words

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.max_words:
            self.clear()
        ids = self[word] = self._bytes(" " + word)
        return ids

    def _bytes(self, text: str) -> bytes:
        return np.fromiter(self.encode(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        if _SPACES.search(text):
            return self._bytes(text)
        first, *words = text.split(" ")
        return (self._bytes(first) if first else b"") + b"".join(map(self.__getitem__, words))

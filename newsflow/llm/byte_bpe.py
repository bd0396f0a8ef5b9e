"""Byte-level BPE by a finite-state transducer, and streaming decoding.

Repeated merging gives the one token sequence in which every two neighbours
would also be left apart if they stood alone. That makes encoding local: after
each byte, the readings still possible are a finished token, or unfinished ones
that began after an earlier token. A state of the transducer is the set of these readings.
Once only the finished one is left, or the piece ends, the tokens up to there
are certain and come out. States and transitions are worked out when a text first
needs them and kept.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from newsflow.llm.token_ids import TokenCache

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = 1 << 60


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from the lines of a .tiktoken file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class Transducer:
    """Encodes one piece of text; keeps at most ``max_states`` states, then starts afresh."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = 200_000):
        self.ranks, self.max_states = ranks, max_states
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.apart: dict[int, bool] = {}
        self.made_of: dict[bytes, tuple[bytes, bytes]] = {}
        self.spines: tuple[dict[int, list], dict[int, list]] = ({}, {})
        self._restart()

    def _restart(self) -> None:
        # A reading is (last finished token, bytes since then).
        start = ((None, b""),)
        self.numbers, self.readings = {start: 0}, [start]
        self.finished, self.certain, self.arcs = [None], set(), {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge made a token."""
        if token not in self.made_of:
            parts = [token[k : k + 1] for k in range(len(token))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
                k = ranks.index(min(ranks))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self.made_of[token] = parts[0], parts[1]
        return self.made_of[token]

    def _spine(self, token: int, right: bool) -> list[tuple[bytes, int]]:
        """The parts that touch a token's edge, each with the rank at which it merges into the next larger one."""
        spine = self.spines[right].get(token)
        if spine is None:
            part, spine = self.tokens[token], [(self.tokens[token], _NEVER)]
            while len(part) > 1:
                rank, part = self.ranks[part], self._halves(part)[right]
                spine.append((part, rank))
            self.spines[right][token] = spine
        return spine

    def stays_apart(self, left: int | None, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are."""
        if left is None:
            return True
        pair = left << 32 | right
        apart = self.apart.get(pair)
        if apart is None:
            # They are torn if some parts at the border merge before either grows
            # inside its own token; of equal ranks the leftmost pair merges first.
            apart, ranks, others = True, self.ranks, self._spine(right, False)
            for a, a_grows in self._spine(left, True):
                for b, b_grows in others:
                    rank = ranks.get(a + b)
                    if rank is not None and rank < a_grows and rank <= b_grows:
                        apart = False
            self.apart[pair] = apart
        return apart

    def _step(self, state: int, byte: int) -> int:
        following, finished = [], None
        for last, part in self.readings[state]:
            part += bytes([byte])
            if part in self.beginnings:
                following.append((last, part))
            token = self.ranks.get(part)
            if finished is None and token is not None and self.stays_apart(last, token):
                finished = token
        following.append((finished, b""))
        readings = tuple(following)
        if readings not in self.numbers:
            self.numbers[readings] = number = len(self.readings)
            self.readings.append(readings)
            self.finished.append((finished, len(self.tokens[finished])))
            if len(readings) == 1:
                self.certain.add(number)
        self.arcs[state << 8 | byte] = number = self.numbers[readings]
        return number

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if piece in self.ranks:
            return (self.ranks[piece],)
        if len(self.readings) > self.max_states:
            self._restart()
        arcs, certain = self.arcs, self.certain
        state, path, out = 0, [], []
        for byte in piece:
            state = arcs.get(state << 8 | byte) or self._step(state, byte)
            path.append(state)
            if state in certain:
                out += self._tokens(path)
                path = []
        return (*out, *self._tokens(path))

    def _tokens(self, path: list[int]) -> list[int]:
        """The tokens that end at the last state of a path, and before them, back to its start."""
        at, found = len(path), []
        while at > 0:
            token, length = self.finished[path[at - 1]]
            found.append(token)
            at -= length
        return found[::-1]


class Encoder:
    """Token ids of texts, each piece of the split pattern encoded on its own."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.split = regex.compile(PATTERN).findall

    def encode(self, text: str) -> list[int]:
        encode = self.transducer.encode
        return [token for piece in self.split(text) for token in encode(piece.encode("utf-8", "replace"))]


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> tuple[TokenCache, dict[int, bytes], dict[int, str]]:
    """The cached encoder of a .tiktoken file's content, with the bytes and the decimal form of each id.

    A worker process keeps it from task to task."""
    own = Encoder(read_ranks(ranks))
    return TokenCache(own.encode), own.transducer.tokens, {i: str(i) for i in own.transducer.tokens}


def decode(ids: list[int], tokens: dict[int, bytes], step: int = 65_536) -> Iterator[str]:
    """Text of a stream of ids, piece by piece.

    The UTF-8 decoder keeps its state between steps, so a character whose bytes
    lie in several tokens comes out once it is complete."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), step):
        yield machine.decode(b"".join([tokens[i] for i in ids[at : at + step]]))
    yield machine.decode(b"", final=True)


DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode each text of doc_id and text, decode its ids, and digest both.

    ``ranks`` is the content of a .tiktoken file. Null texts count as empty."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, tokens, names = encoder(ranks)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = np.frombuffer(cache.ids(text or ""), "<u4").tolist()
                back = hashlib.sha256()
                for part in decode(ids, tokens):
                    back.update(part.encode())
                rows.append((len(ids), hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest(),
                             back.hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return docs.select("doc_id", "text").mapInPandas(digest, DIGESTS)

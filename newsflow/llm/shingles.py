"""Word shingles of whole texts as 64-bit hashes, computed with numpy inside tasks."""

from __future__ import annotations

import numpy as np

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, np.uint64(base))]), dtype=np.uint64)


# A word's hash is a slice of a running sum, divided by the power it starts at;
# the base is odd, so it has an inverse modulo 2**64.
_POWER = _powers(int(_BASE), _BLOCK)
_INVERSE = _powers(pow(int(_BASE), -1, 1 << 64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _block_hashes(data: np.ndarray) -> np.ndarray:
    edge = np.empty(len(data) + 1, bool)
    inside = _WORD[data]
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edges = np.flatnonzero(edge)
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    if len(data) > _BLOCK:
        powers, inverse = _powers(int(_BASE), len(data)), _powers(pow(int(_BASE), -1, 1 << 64), len(data))
    else:
        powers, inverse = _POWER, _INVERSE
    np.cumsum(_BYTE[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """One hash per white-space separated word, ASCII letters lower-cased.

    Long texts are hashed in blocks that end at white space, so that the
    working arrays stay small."""
    raw = text.encode("utf-8", "surrogatepass").translate(_LOWER)
    data = np.frombuffer(raw, np.uint8)
    if len(data) <= _BLOCK:
        return _block_hashes(data) if len(data) else np.empty(0, np.uint64)
    parts, at = [], 0
    while at < len(data):
        end = at + _BLOCK
        while end < len(data) and _WORD[data[end]]:
            end += 1
        parts.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words.

    A shorter text is one shingle; a text without words has none."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, np.uint64(width))
    for k in range(width):
        total = total * _BASE + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mix(total))

"""Quality classifier: a small convolutional network over the bytes of whole texts.

Learned filters look at every run of WIDTH bytes. Their strongest responses are
taken in overlapping chunks that cover the text, together with the share of
8-byte runs that repeat within a chunk. The mean and the maximum over all chunks
give one probability. Everything is numpy: training on a bounded sample on the
driver, scoring inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH = 4
FILTERS = 12
#: Chunks are two steps long and start at every step.
STEP = 256
_BATCH = 1 << 17


@dataclass
class Network:
    filters: np.ndarray  # WIDTH x 256 x FILTERS: a filter's weight for each byte at each place
    weights: np.ndarray  # over the mean and the maximum of all chunks' features
    bias: float


def _padded(text: str | None) -> np.ndarray:
    """The bytes of a text, filled up with zeros to whole steps."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    out = np.zeros(max(1, -(-len(data) // STEP)) * STEP, np.uint8)
    out[: len(data)] = data
    return out


def _responses(data: np.ndarray, filters: np.ndarray) -> np.ndarray:
    ends = np.concatenate([data, np.zeros(WIDTH - 1, np.uint8)])
    total = filters[0].take(data, axis=0)
    for k in range(1, WIDTH):
        total += filters[k].take(ends[k : k + len(data)], axis=0)
    return total.reshape(-1, STEP, filters.shape[2])


def _repeats(data: np.ndarray) -> np.ndarray:
    """Share of 8-byte runs in each step that occur earlier in it; zeros at a text's end don't count."""
    steps = data.reshape(-1, STEP)
    runs = np.lib.stride_tricks.sliding_window_view(steps, 8, axis=1)
    runs = np.sort(np.ascontiguousarray(runs).view(np.uint64)[..., 0], axis=1)
    return ((runs[:, 1:] == runs[:, :-1]) & (runs[:, 1:] != 0)).mean(1)


def _chunks(steps: np.ndarray) -> np.ndarray:
    return np.maximum(steps[:-1], steps[1:]) if len(steps) > 1 else steps


def _features(steps: np.ndarray) -> np.ndarray:
    chunks = _chunks(steps)
    return np.concatenate([chunks.mean(0), chunks.max(0)])


def score(texts, network: Network) -> np.ndarray:
    """Probability of label 1 for each text; null and empty texts get one too."""
    out, held, size = [], [], 0

    def flush() -> None:
        data = np.concatenate(held)
        steps = np.concatenate([np.concatenate([np.maximum(_responses(part, network.filters).max(1), 0), _repeats(part)[:, None]], 1)
                                for part in (data[at : at + _BATCH] for at in range(0, len(data), _BATCH))])
        at = 0
        for text in held:
            n = len(text) // STEP
            out.append(_features(steps[at : at + n]) @ network.weights + network.bias)
            at += n

    for text in texts:
        held.append(_padded(text))
        size += len(held[-1])
        if size >= _BATCH:
            flush()
            held, size = [], 0
    if held:
        flush()
    return 1 / (1 + np.exp(-np.clip(np.array(out, np.float64), -30, 30)))


def train(texts: list[str], labels: np.ndarray, epochs: int = 4, rate: float = 0.05, seed: int = 3) -> Network:
    """Fit by stochastic gradient steps of adaptive size, each label's texts weighing the same in all."""
    rng = np.random.default_rng(seed)
    filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, 2 * (FILTERS + 1)), 0.0
    labels = np.asarray(labels, float)
    share = np.array([max(1, (labels == k).sum()) for k in (0, 1)]) / max(1, len(labels))
    seen = [np.full_like(filters, 1e-4), np.full_like(weights, 1e-4), 1e-4]
    data = [_padded(text) for text in texts]
    for _ in range(epochs):
        for k in rng.permutation(len(data)):
            responses = _responses(data[k], filters)
            places = responses.argmax(1)
            best = np.take_along_axis(responses, places[:, None], 1)[:, 0]
            steps = np.concatenate([np.maximum(best, 0), _repeats(data[k])[:, None]], 1)
            features = _features(steps)
            guess = 1 / (1 + np.exp(-np.clip(features @ weights + bias, -30, 30)))
            error = (guess - labels[k]) * 0.5 / share[int(labels[k])]
            # Back through maximum and mean to the bytes behind each filter's best response.
            chunks, n, width = _chunks(steps), len(steps), FILTERS + 1
            back = np.zeros_like(steps)
            pull = np.full_like(chunks, error / len(chunks)) * weights[:width]
            pull[chunks.argmax(0), np.arange(width)] += error * weights[width:]
            second = (steps[1:] > steps[:-1]) if n > 1 else np.zeros_like(chunks, bool)
            back[: len(chunks)] += np.where(second, 0, pull)
            if n > 1:
                back[1:] += np.where(second, pull, 0)
            step, which = np.nonzero((back[:, :FILTERS] != 0) & (best > 0))
            at = step * STEP + places[step, which]
            ends = np.concatenate([data[k], np.zeros(WIDTH - 1, np.uint8)])
            slope = np.zeros_like(filters)
            for j in range(WIDTH):
                np.add.at(slope[j], (ends[at + j], which), back[step, which])
            for value, grad, total in ((filters, slope, seen[0]), (weights, error * features, seen[1])):
                total += grad * grad
                value -= rate * grad / np.sqrt(total)
            seen[2] += error * error
            bias -= rate * error / np.sqrt(seen[2])
    return Network(filters, weights, bias)

"""Hashed word shingles of whole texts, computed for a batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20)
_BYTE = _RANDOM.integers(0, 2**64, 256, "u8")  # a random number for each byte
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_CHUNK = 1 << 20
# Powers of the base and of its inverse, so that a stretch of bytes hashes the same wherever it stands.
_POWERS, _INVERSES = (np.cumprod(np.append(np.ones(1, "u8"), np.full(_CHUNK, b, "u8")), dtype="u8") for b in (_BASE, _INVERSE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a UTF-8 text, A to Z counting as a to z."""
    if not data:
        return np.empty(0, "u8")
    text = np.frombuffer(data.lower(), "u1")
    word = ~_SPACE[text]
    edges = np.flatnonzero(np.diff(word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), "u8")
    for at in range(0, len(text), _CHUNK):  # a word that crosses chunks adds up over them
        part = _BYTE[text[at:at + _CHUNK]] * _POWERS[:min(_CHUNK, len(text) - at)]
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(part, dtype="u8")])
        inside = slice(np.searchsorted(ends, at, "right"), np.searchsorted(starts, at + len(part), "left"))
        a = np.maximum(starts[inside] - at, 0)
        b = np.minimum(ends[inside] - at, len(part))
        done = np.maximum(at - starts[inside], 0)  # bytes of the word before this chunk
        own = (sums[b] - sums[a]) * _INVERSES[a]
        if done.any():
            own *= np.array([pow(_BASE, int(d), 2**64) for d in done], "u8")
        hashes[inside] += own
    return mix(hashes + (ends - starts).astype("u8"))


def shingle_set(data: bytes, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    total = np.full(len(hashes) - size + 1, size, "u8")
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:len(hashes) - size + 1 + k]
    return np.unique(mix(total))


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; none for NULL."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()

"""Hashes of all words of many texts at once, for the jobs that work on bags or runs of
words.

A word is a run of bytes that are not separators; A-Z count as a-z.  Whole texts are
hashed with a few array operations instead of one Python step for each word: a running
sum of byte codes times powers of one base gives every word's polynomial hash as the
difference of two sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes hashed at a time; a longer text is cut at separators.
_PIECE = 1 << 19

#: White space only: punctuation belongs to the word.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All ASCII characters that are neither letters nor digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_FOLDED = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)[_FOLDED]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(n, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors))


def word_spans(gaps: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words begin and end: runs of bytes that are no gaps and lie in one text.
    Texts start at ``bounds[:-1]``."""
    inside = np.zeros(len(gaps) + 2, bool)
    inside[1:-1] = ~gaps
    cut = np.zeros(len(gaps) + 1, bool)
    cut[bounds] = True
    return np.flatnonzero(inside[1:] & (~inside[:-1] | cut)), np.flatnonzero(inside[:-1] & (~inside[1:] | cut))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span; neighbouring spans are worked out together, piece by piece."""
    hashes, first = np.zeros(len(starts), np.uint64), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + _PIECE, "right")))
        low, n = starts[first], int(ends[last - 1] - starts[first])
        _Powers.reach(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data[low : low + n]] * _Powers.up[:n], out=sums[1:])
        own, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = mix((sums[end] - sums[own]) * _Powers.down[own])
        first = last
    return hashes


def _hash_piece(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of ``data``, whose texts start at ``bounds[:-1]``, and for each bound
    the number of words before it."""
    starts, ends = word_spans(separators[data], bounds)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def _long_text(data: np.ndarray, separators: np.ndarray) -> np.ndarray:
    """Word hashes of one long text, cut into pieces at separators."""
    found, start = [], 0
    while start < len(data):
        end = min(len(data), start + _PIECE)
        while end < len(data):
            gaps = np.flatnonzero(separators[data[start:end]])
            if len(gaps):
                end = start + int(gaps[-1]) + 1
                break
            end = min(len(data), end + (end - start))
        piece = data[start:end]
        found.append(_hash_piece(piece, np.array([0, len(piece)]), separators)[0])
        start = end
    return np.concatenate(found)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def hash_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words of whole texts, in order.

    Yields runs of neighbouring texts as ``(first, hashes, bounds)``: text ``first + i``
    has the words ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + _PIECE, "right")) - 1
        if last <= first:
            hashes = _long_text(data[bounds[first] : bounds[first + 1]], separators)
            yield first, hashes, np.array([0, len(hashes)])
            first += 1
            continue
        last = min(last, len(texts))
        yield first, *_hash_piece(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], separators)
        first = last

"""Word shingles of many texts at once, hashed with numpy.

A text's words are its runs of characters other than ASCII white space (space, tab to
carriage return), with the letters A-Z lower-cased. Its shingles are the distinct runs of
``width`` consecutive words; a text with fewer words has one shingle, the whole sequence,
and a text without words has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

# Texts are hashed in groups of about this many bytes, and longer ones in parts of it, which bounds the working arrays.
GROUP_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NEXT_SPACE = re.compile(rb"[\t-\r ]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of ``data`` and the byte offset where each word starts."""
    hashes, places, start = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while start < len(data):
        space = _NEXT_SPACE.search(data, start + GROUP_BYTES)
        end = space.start() if space else len(data)
        found, at = _hashes_of_part(data[start:end])
        hashes.append(found)
        places.append(at + start)
        start = end
    return np.concatenate(hashes), np.concatenate(places)


def _hashes_of_part(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(~_SPACE[raw])
    if not len(at):
        return np.empty(0, np.uint64), at
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    lengths = np.diff(first, append=len(at))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()) + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = _BYTE_VALUES[_LOWER[raw[at]]] * powers[place]
    return mix(np.add.reduceat(values, first)), at[first]


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles (empty for no words or null)."""
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    start = 0
    while start < len(texts):
        parts, size = [], 0
        while start + len(parts) < len(texts) and (not parts or size < GROUP_BYTES):
            parts.append((texts[start + len(parts)] or "").encode("utf-8", "surrogatepass"))
            size += len(parts[-1]) + 1
        start += len(parts)
        words, at = word_hashes(b"\n".join(parts))
        edges = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])])
        bounds = np.searchsorted(at, edges)
        runs = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            runs += words[k : k + len(runs)] * factors[k]
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                short = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.empty(0, np.uint64)

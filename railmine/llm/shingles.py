"""Word shingles as 64-bit hashes, computed with NumPy over the UTF-8 bytes of Arrow text columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased. All separators are ASCII, so cutting bytes cuts the same words as
cutting characters. A document's set holds its distinct shingles of ``width`` consecutive words; a
shorter document has one shingle, its whole word sequence; a document without words has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20
LONG_WORD = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(SEPARATORS)] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; each seed gives another one-to-one mapping."""
    x = x + np.uint64((seed * 0xD1342543DE82EF95 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One hash for each word ``data[start:start + length]`` of lower-cased bytes."""
    out = lengths.astype(np.uint64)
    order = np.argsort(-lengths, kind="stable")
    by_length = lengths[order]
    at, acc = starts[order], out[order]
    first_short = int(np.searchsorted(-by_length, -LONG_WORD, side="left"))
    live = len(order)
    for k in range(min(LONG_WORD, int(by_length[0]) if live else 0)):
        live = int(np.searchsorted(-by_length, -k, side="left"))
        acc[:live] = acc[:live] * _STEP + data[at[:live] + k] + np.uint64(1)
    for i in range(first_short):
        word = data[at[i] : at[i] + by_length[i]].tobytes()
        acc[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    out[order] = acc
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    return (np.frombuffer(raw, dtype=np.uint8) if raw else np.zeros(0, np.uint8)), offsets


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; null and empty texts give none."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield from _sets_of(_LOWER[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first], width)
        first = last


def _sets_of(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    word = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | edge[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    words = hash_words(data, starts, np.flatnonzero(ends) + 1 - starts)
    bounds = np.searchsorted(starts, offsets)
    n = max(len(words) - width + 1, 0)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        runs = runs * _STEP + words[k : k + n]
    runs = mix(runs, 1)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:
            whole = int(b - a)
            for h in words[a:b].tolist():
                whole = (whole * int(_STEP) + h) & 0xFFFFFFFFFFFFFFFF
            yield mix(np.array([whole], dtype=np.uint64), 2)
        else:
            yield np.zeros(0, dtype=np.uint64)

"""Words of an Arrow string column as numpy arrays, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_STEP = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes that stand inside a word: everything but ASCII white space.
INK = np.ones(256, bool)
INK[[9, 10, 11, 12, 13, 32]] = False
#: Digits, lower-case ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[97:123] = LETTERS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(_STEP))


class Words(NamedTuple):
    data: np.ndarray  #: lower-cased bytes of all texts
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: the byte after each word
    first: np.ndarray  #: words first[i]:first[i + 1] belong to text i
    offsets: np.ndarray  #: bytes offsets[i]:offsets[i + 1] belong to text i


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each text starts; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def split(texts: pa.Array, inside: np.ndarray) -> Words:
    """Runs of ``inside`` bytes in the texts, A-Z lower-cased; a word never crosses two texts."""
    data, offsets = bytes_of(texts)
    data = lowered(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = inside[data]
    here, before = np.append(inside, False), np.insert(inside, 0, False)
    starts = np.flatnonzero(here & (~before | edge))
    return Words(data, starts, np.flatnonzero(before & (~here | edge)), np.searchsorted(starts, offsets), offsets)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words wherever they stand."""
    n = len(words.data) + 1
    total = np.insert(np.cumsum(_BYTE[words.data] * _powers(_STEP, n)[:-1], dtype=U64), 0, U64(0))
    return mix((total[words.ends] - total[words.starts]) * _powers(pow(_STEP, -1, 2**64), n)[words.starts])


def slices(texts: pa.Array, size: int = 1 << 18) -> Iterator[tuple[int, pa.Array]]:
    """The texts in runs of about ``size`` bytes (one text at least), with each run's first index.

    Work arrays are several times as large as the text they describe; short runs bound them.
    """
    _, at = bytes_of(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, side="right")) - 1)
        yield i, texts.slice(i, j - i)
        i = j

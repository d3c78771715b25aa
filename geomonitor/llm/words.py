"""Word and shingle hashes of whole texts, computed with NumPy on Arrow string buffers.

A word is a maximal run of ASCII letters and digits and of any non-ASCII characters; ASCII
upper case counts as lower case. Hashes depend on the word alone, so they agree between
tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(33)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[65:91] = _IS_WORD[128:] = True

#: Words that end at white space only.
ALL_BUT_SPACE = np.ones(256, dtype=bool)
ALL_BUT_SPACE[9:14] = ALL_BUT_SPACE[32] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = values ^ (values >> _SHIFT)
    values *= _MIX_1
    values ^= values >> _SHIFT
    values *= _MIX_2
    values ^= values >> _SHIFT
    return values


_BYTE_CODES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _power_table(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


@dataclass
class Words:
    """Words of some texts: text ``d`` owns words ``offsets[d]:offsets[d + 1]``.

    ``starts`` and ``stops`` are byte positions in the texts laid end to end.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    stops: np.ndarray | None = None


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts (null: empty) into runs of whole texts of about ``size`` bytes."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(ends, ends[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield start, texts.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array, word_bytes: np.ndarray = _IS_WORD) -> Words:
    """Hash every word of a slice of texts in a fixed number of passes over their bytes.

    ``word_bytes`` tells for each byte whether it belongs to a word.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    total = int(ends[-1] - ends[0])
    if not total:
        none = np.empty(0, np.int64)
        return Words(none.view(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[:-1][ends[:-1] < total]
    first[borders] = inside[borders]
    last = np.empty(total, bool)
    last[:-1] = inside[:-1] & (~inside[1:] | first[1:])
    last[-1] = inside[-1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(total + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power_table("up", total + 1)[:total], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power_table("down", total + 1)[starts])
    return Words(hashes, np.searchsorted(starts, ends), starts, stops)


def word_hash(word: str) -> int:
    """The hash that ``hash_words`` gives a single word."""
    return int(hash_words(pa.array([word], pa.large_string())).hashes[0])


def hash_runs(words: Words, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each run of words ``first[k]:stop[k]``; equal runs have equal hashes wherever they stand."""
    size = len(words.hashes)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(words.hashes * _power_table("up", size + 1)[:size], out=sums[1:])
    return mix((sums[stop] - sums[first]) * _power_table("down", size + 1)[first])


def hash_shingles(words: Words, n: int = 5) -> Words:
    """Hashes of all runs of ``n`` words of each text.

    A text with fewer words, but at least one, has one shingle of all its words; a text
    without words has none.
    """
    count = np.diff(words.offsets)
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    size = len(words.hashes)
    runs = np.zeros(size, np.uint64)
    for k in range(n):
        runs += padded[k:k + size] * np.uint64(2 * k + 3) ** np.uint64(7)
    short = np.flatnonzero((count > 0) & (count < n))
    for d in short:
        own = words.hashes[words.offsets[d]:words.offsets[d + 1]]
        runs[words.offsets[d]] = sum(int(h) * (2 * k + 3) ** 7 for k, h in enumerate(own)) & (2**64 - 1)
    kept = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(kept)])
    take = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], kept)
    return Words(mix(runs[take]), offsets)


def shingle_sets(shingles: Words) -> list[np.ndarray]:
    """The sorted set of 32-bit shingle hashes of each text."""
    short = (shingles.hashes >> np.uint64(32)).astype(np.uint32)
    sets = []
    for a, b in zip(shingles.offsets[:-1], shingles.offsets[1:]):
        own = np.sort(short[a:b])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own)
    return sets

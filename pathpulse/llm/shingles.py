"""Words and word shingles of whole batches of texts, as 64-bit hashes.

All texts of a batch are hashed at once over their byte buffer.  Words are runs
of anything but ASCII white space, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pathpulse.llm.arrow import text_bounds

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: A random number for each byte, the same in every process; upper-case letters share their lower-case one.
BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


_KEPT_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1); short runs are kept for the next batch."""
    kept = _KEPT_POWERS.get(int(base))
    if kept is None or len(kept) < n:
        kept = np.full(max(1, n), base, dtype=np.uint64)
        kept[0] = 1
        np.cumprod(kept, dtype=np.uint64, out=kept)
        if n <= 4 << 20:
            _KEPT_POWERS[int(base)] = kept
    return kept[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, the row where each text's words begin, and the words' byte spans.

    Returns (hashes, bounds, begins, ends): the words of text i are those from
    bounds[i] to bounds[i + 1]; begins and ends count bytes from the text's start.
    Null texts have no words.
    """
    offsets = text_bounds(texts).astype(np.int64)
    first, last = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[first:last]
    offsets = offsets - first
    inside = ~IS_SPACE[data]
    starts_text = np.zeros(len(data) + 1, dtype=bool)
    starts_text[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    begins = np.flatnonzero(after & (~before | starts_text))
    ends = np.flatnonzero(before & (~after | starts_text))
    powers = _powers(BASE, len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * powers[:-1], dtype=np.uint64)))
    # The sum over a word's bytes, moved back to where the word begins.
    back = _powers(_inverse(BASE), len(data) + 1)
    hashes = mix((sums[ends] - sums[begins]) * back[begins] + (ends - begins).astype(np.uint64))
    bounds = np.searchsorted(begins, offsets)
    shift = np.repeat(offsets[:-1], np.diff(bounds))
    return hashes, bounds, begins - shift, ends - shift


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words (none if there are fewer)."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i, factor in enumerate(_powers(np.uint64(0xD1342543DE82EF95), size + 1)[1:]):
        total += words[i:i + n] * factor
    return mix(total)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending: (hashes, bounds).

    A text with fewer than ``size`` words has the whole sequence as its one
    shingle; a text without words, or null, has none.
    """
    words, bounds, _, _ = word_hashes(texts)
    grams = gram_hashes(words, size)
    sets = []
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - begin >= size:
            own = np.sort(grams[begin:end - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(gram_hashes(words[begin:end], end - begin) if end > begin else words[:0])
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else words[:0]), np.concatenate(([0], np.cumsum(lengths)))

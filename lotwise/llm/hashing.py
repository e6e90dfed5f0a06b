"""Vectorised word and n-gram hashing of Arrow text columns, and a bounded filter of hashes.

Words are runs of characters other than the space and the control characters
tab to carriage return.  All hashes are 64-bit and depend on nothing but the
text, so every task and every retry computes the same ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BYTES_AT_ONCE = 1 << 21
_WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
_GRAM_STEP = np.uint64(0xD6E8FEB86659FD93)
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _GRAM_STEP)
    values[[32, 9, 10, 11, 12, 13]] = 0
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for text i its words' range ``first[i]:first[i + 1]``.

    A null text has no words.  ``fold_case`` treats A-Z as a-z.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    values = _VALUES[fold_case]
    inside = values[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    starts = np.flatnonzero(begins)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BYTES_AT_ONCE)))
        stop = starts[j] if j < len(starts) else len(data)
        begin = starts[i:j] - starts[i]
        lengths = np.diff(begin, append=stop - starts[i])
        place = np.arange(stop - starts[i]) - np.repeat(begin, lengths)
        powers = np.full(int(lengths.max()), _WORD_STEP, np.uint64)
        np.multiply.accumulate(powers, out=powers)
        # bytes of the gap after a word count 0
        out[i:j] = np.add.reduceat(values[data[starts[i]:stop]] * powers[place], begin)
        i = j
    return mix(out), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; the last ``k - 1`` positions have none."""
    n = max(0, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * _GRAM_STEP + words[j:n + j]
    return mix(out)


def whole_grams(first: np.ndarray, k: int) -> np.ndarray:
    """Per position, whether ``k`` words from it on lie in one text."""
    n = max(0, int(first[-1]) - k + 1)
    ends = np.repeat(first[1:], np.diff(first))[:n]
    return np.arange(n) + k <= ends


def owners(first: np.ndarray) -> np.ndarray:
    """The text's number for each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def collect_filter(hashes: DataFrame, column: str, expected: int, most_bits: int = 1 << 28) -> np.ndarray:
    """A bitmap that tells which hashes may be in ``column``: no member is missed, a few others pass.

    One bit in thirty-two is set, up to the largest size ``most_bits``; beyond
    it the bitmap stays bounded and lets more hashes pass, which costs work,
    never results.  The array can be broadcast.
    """
    bits = min(most_bits, 1 << max(16, (32 * max(expected, 1) - 1).bit_length()))
    bit = F.col(column).bitwiseAND(bits - 1)
    rows = (hashes.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, int({column} & 63))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set that ``bitmap`` was collected from."""
    bit = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1

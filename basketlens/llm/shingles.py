"""Word shingles of many texts at once, as 64-bit hashes in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from .arrow_text import ragged, text_bytes

_draw = np.random.default_rng(0x5EED)
#: A random number per byte value, and the odd base that weighs positions.
BYTE_CODES = _draw.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def cell(hashes: np.ndarray, cells: int) -> np.ndarray:
    """Cell of each hash in a table whose size is a power of two."""
    return (hashes >> np.uint64(65 - cells.bit_length())).astype(np.int64)


def word_hashes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, ASCII case aside, and the number of words per text.

    Words are runs of bytes other than ASCII white space.  With prefix sums of weighted
    byte codes, each word costs the same whatever its length.
    """
    in_word = ~SPACE[flat]
    before = np.zeros(len(flat), bool)
    before[1:] = in_word[:-1]
    first = offsets[:-1][offsets[:-1] < len(flat)]
    before[first] = False
    starts = np.flatnonzero(in_word & ~before)
    after = np.zeros(len(flat), bool)
    after[:-1] = in_word[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(in_word & ~after) + 1
    power = np.ones(len(flat) + 1, np.uint64)
    power[1:] = BASE
    np.multiply.accumulate(power, out=power)
    total = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(BYTE_CODES[flat] * power[:-1], out=total[1:])
    power[1:] = BASE_INVERSE
    np.multiply.accumulate(power, out=power)
    words = mixed((total[ends] - total[starts]) * power[starts])
    return words, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, size: int, commonness: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words of each text, flat, and how many each text has.

    A text with fewer words has one shingle, its whole sequence; one without words has
    none.  Within a text they are sorted by hash, or first by ``commonness`` of their ``cell``.
    """
    flat, offsets = text_bytes(texts)
    words, n_words = word_hashes(flat, offsets)
    first = np.cumsum(n_words) - n_words
    n = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    owner, at = np.repeat(np.arange(len(n)), n), ragged(first, n)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    short = n_words[owner] < size
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = padded[at + k]
        if short.any():
            word = np.where(short & (k >= n_words[owner]), np.uint64(k), word)
        hashes = (hashes ^ word) * BASE + np.uint64(k + 1)
        hashes ^= hashes >> np.uint64(31)
    hashes = mixed(hashes)
    if commonness is None:
        order = np.lexsort((hashes, owner))
    else:
        order = np.lexsort((hashes, commonness[cell(hashes, len(commonness))], owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(n))

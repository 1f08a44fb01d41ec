"""Hashed word shingles of whole texts, computed a record batch at a time.

Words are the runs between ASCII white space after lower-casing A-Z.  A text's
shingles are its distinct runs of ``width`` words; a text with fewer words has
one shingle, its whole sequence; a text without words (or a null) has none.
Each shingle is represented by a 64-bit hash that is the same in every process.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(33)


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scramble of 64-bit values."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the offsets of each text's words."""
    if len(texts) == 0:
        return np.zeros(0, "uint64"), np.zeros(1, "int64")
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    offsets = words.offsets.to_numpy().astype("int64")
    coded = words.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    if len(names) == 0:
        return np.zeros(0, "uint64"), offsets - offsets[0]
    hashed = pd.util.hash_array(names, categorize=False)
    codes = coded.indices.to_numpy()
    filled = (names != "")[codes]
    before = np.concatenate([[0], np.cumsum(filled)])
    return hashed[codes][filled], before[offsets - offsets[0]]


def shingle_sets(texts: pa.Array, width: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, offsets = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), "uint64")
    for k in range(width):
        runs = runs * _STEP + words[k: k + len(runs)]
    runs = mix(runs)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= width:
            sets.append(np.unique(runs[start: end - width + 1]))
        elif end > start:
            short = np.array([end - start], "uint64")
            for word in words[start:end]:
                short = short * _STEP + word
            sets.append(mix(short))
        else:
            sets.append(np.zeros(0, "uint64"))
    return sets

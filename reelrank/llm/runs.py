"""Runs of chosen bytes in batches of texts, such as letters or letters and digits."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelrank.llm.words import LOWER, Texts, Words

_CODES = np.arange(256)
ASCII_LETTERS = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
ASCII_DIGITS = (_CODES >= 48) & (_CODES <= 57)


def latin_letters(texts: Texts) -> np.ndarray:
    """Marks the bytes of A-Z, a-z and the code points U+00C0 to U+00FF, which are the byte C3 and one more."""
    lead = texts.data == 0xC3
    solid = ASCII_LETTERS[texts.data] | lead
    solid[1:] |= lead[:-1]
    return solid


def runs(texts: Texts, solid: np.ndarray) -> Words:
    """Maximal runs of marked bytes; none crosses from one text to the next."""
    n = len(solid)
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid[1:], [False]]))) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def spelled(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts of some runs, with A-Z as a-z."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = LOWER[texts.data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())

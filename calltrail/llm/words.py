"""Words of whole texts as arrays, for code that runs inside Spark tasks.

Words are cut at space, tab, line feed, vertical tab, form feed and carriage return
alone and, where asked, A-Z alone are lower-cased, so results do not depend on Unicode
tables. Each distinct word of a batch is handled once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """The words of several texts: text ``i`` has ``codes[starts[i]:starts[i + 1]]``,
    which are positions in ``distinct``."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> Words:
    """The white-space separated words of each text; none for null."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = lists.flatten()
    there = pc.greater(pc.binary_length(flat), 0)  # white space at either end gives ""
    before = np.concatenate([[0], np.cumsum(there.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    coded = flat.filter(there).dictionary_encode()
    return Words(before[offsets - offsets[0]], coded.indices.to_numpy(), coded.dictionary)


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the distinct hashes of ``width`` consecutive words, sorted.

    A-Z are lower-cased. A text of fewer words, but not none, has its whole word
    sequence as the one shingle; a text without words has the empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words.distinct)[words.codes]
    for start, stop in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        own = hashes[start:stop]
        size = min(width, len(own))
        last = len(own) - size + 1 if size else 0
        mixed = np.full(last, size, dtype=np.uint64)
        for step in range(size):
            mixed += own[step : step + last]
            mixed *= _MIX
            mixed ^= mixed >> np.uint64(29)
        yield np.unique(mixed)

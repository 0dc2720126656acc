"""Splitting whole columns of texts into words with Arrow kernels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at a time; a longer text is split by itself.
PORTION = 8 << 20


def portions(batches: Iterable[pa.RecordBatch], column: str, size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """The rows in slices of about `size` bytes of text, so that memory doesn't follow the number of rows in a batch."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, separators: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of all texts in order: the text each belongs to, its number among the distinct words, and these.

    Only A-Z are put in small letters.  `separators` is a regular expression
    for what stands between words.  A null text has no words.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), separators)
    owner, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    return owner.filter(filled).to_numpy().astype(np.int64), coded.indices.to_numpy().astype(np.int64), coded.dictionary

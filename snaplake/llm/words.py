"""Word hashes of many texts at once, for operators that compare runs of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snaplake.llm.recompression import hash_words

TEXT_BYTES = 1 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, in pieces with about ``limit`` bytes of text; a longer text is a piece of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(batch):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def lower_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, one after another, and the number of words of each text.

    Words stand between ASCII white space; A to Z count as lower case.  NULL has no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    words = lists.flatten()
    found = words.dictionary_encode()
    hashes = hash_words([word.encode() for word in found.dictionary.to_pylist()])
    empty = pc.equal(words, "").to_numpy(zero_copy_only=False)  # what a text of white space alone is split into
    hashes = hashes[found.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    if empty.any():
        lengths -= np.bincount(np.repeat(np.arange(len(lengths)), lengths)[empty], minlength=len(lengths))
        hashes = hashes[~empty]
    return hashes, lengths

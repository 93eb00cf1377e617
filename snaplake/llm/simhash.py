"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are embedded in a space that forgets where in a segment a bit is:
each segment of the 64 bits is replaced by its number of one bits.  Flipping a
bit changes one count by one, so the Manhattan distance of two count vectors
never exceeds the bit distance of their fingerprints.

Vectors within distance d are found through a grid.  Cut into bands, they agree
in all but d of them at least, so every vector enters one cell for each choice
of ``bands - d`` bands, named by its counts there.  Vectors that share a cell are
compared by Manhattan distance, and those within d by their exact bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from snaplake.llm.components import connected_components, smallest_reachable
from snaplake.llm.frames import saved

SEED = 42
BANDS = 6  # cells grow fewer members and each fingerprint more cells with more bands
CELL_BLOCK = 4096  # fingerprints of a cell compared in one piece; larger cells are compared block by block
ODD_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle: int) -> int:
    """Each bit is the majority of that bit over the hashes of all word shingles."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        hashes = np.array([digest(b" ".join(words[i:i + shingle]), SEED)
                           for i in range(start, min(n, start + (1 << 16)))], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint) per document; the 64 bits are held in a signed long."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(add, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def segment_counts(values: np.ndarray) -> np.ndarray:
    """Counts of one bits in all segments of two bits, written as 00, 01 and 11.

    In this form the Manhattan distance of two vectors is the number of bits
    that differ.
    """
    low, high = values & ODD_BITS, (values >> np.uint64(1)) & ODD_BITS
    return (low | high) | ((low & high) << np.uint64(1))


def grid_cells(values: np.ndarray, distance: int, bands: int) -> Iterator[np.ndarray]:
    """The cells of all fingerprints, one array per choice of bands."""
    edges = [2 * (32 * i // bands) for i in range(bands + 1)]
    counts = segment_counts(values)
    for number, chosen in enumerate(combinations(range(bands), bands - distance)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        mixed = ((counts & np.uint64(mask)) ^ np.uint64(number << 58)) * np.uint64(0x9E3779B97F4A7C15)
        yield mixed ^ (mixed >> np.uint64(29))


def link_groups(group: np.ndarray, value: np.ndarray, distance: int) -> np.ndarray:
    """For each row the first row that links lead to, within groups (neighbouring rows of equal ``group``)."""
    counts, label = segment_counts(value), np.arange(len(value))
    found, waiting = [(label[:0], label[:0])], 0
    left, shift = label, 1
    while True:  # compare each row with the next of its group, then with the one after that, and so on
        left = left[left + shift < len(value)]
        left = left[group[left] == group[left + shift]]
        if not len(left):
            break
        right = left + shift
        near = np.bitwise_count(counts[left] ^ counts[right]) <= distance
        a, b = left[near], right[near]
        near = (np.bitwise_count(value[a] ^ value[b]) <= distance) & (label[a] != label[b])
        found.append((a[near], b[near]))
        waiting += int(near.sum())
        if waiting > 1_000_000:  # a dense group has far more links than it needs
            label = _merge(label, found)
            found, waiting = [(label[:0], label[:0])], 0
        shift += 1
    return _merge(label, found)


def _merge(label: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    a, b = (np.concatenate(side) for side in zip(*found))
    return smallest_reachable(len(label), label[a], label[b])[label]


def link_fingerprints(values: DataFrame, distance: int, bands: int = BANDS, block: int = CELL_BLOCK) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``distance`` bits.

    Not every pair is returned: of a dense group, just enough links to hold it together.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = batch["fingerprint"].to_numpy()
            for cell in grid_cells(value.view(np.uint64), distance, bands):
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(value)], ["cell", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(batch["piece"].to_numpy(), batch["fingerprint"].to_numpy()) for batch in batches]
        if not rows:
            return
        piece, value = (np.concatenate(column) for column in zip(*rows))
        first = value[link_groups(piece, value.view(np.uint64), distance)]
        linked = first != value
        yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(first[linked])], ["a", "b"])

    cells = values.mapInArrow(spread, "cell long, fingerprint long")
    cell = W.partitionBy("cell")
    cells = cells.withColumns({"n": F.count(F.lit(1)).over(cell),
                               "at": F.row_number().over(cell.orderBy("fingerprint")) - 1}).where("n > 1")
    # Each block of a cell meets every block, itself included; nearly all cells are one block.
    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n") - 1) / block))
    own = F.floor(F.col("at") / block)
    pieces = cells.select("fingerprint", F.explode(F.transform(blocks, lambda other: F.xxhash64(
        "cell", F.least(own, other), F.greatest(own, other)))).alias("piece"))
    pieces = pieces.select("piece", "fingerprint").repartition("piece").sortWithinPartitions("piece")
    return pieces.mapInArrow(link, "a long, b long").distinct()


def find_near_duplicates(docs: DataFrame, *, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    Texts are lower-cased (A to Z), cut at ASCII white space into words and
    described by all runs of ``shingle`` words, or all words of a shorter text.
    Documents link when their fingerprints differ in ``distance`` bits at most.
    ``component_id`` is the smallest id that links lead to.

    NULL and wordless texts have the fingerprint 0.  A NULL id is never the
    smallest; a component of such rows alone has a NULL id.  Repeated rows are
    documents of one component.  An empty table gives no rows.
    """
    rows = saved(add_fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    values = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(link_fingerprints(values.select("fingerprint"), distance))
    values = values.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = values.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(values.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")

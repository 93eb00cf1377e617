"""Removal of passages that an earlier document already has.

Comparing all windows of all documents would shuffle several times the corpus.
So windows are first named by recompression (see there): neighbouring windows
mostly share a name, and a passage repeated elsewhere has the same names there.
Only windows under a name that several documents share are then compared, by
their own words.

Both comparisons work alike.  A task settles what its own batch of documents
can tell and asks the other batches only once per name or window, so a passage
that a third of all documents share adds a few rows to its key, not billions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from snaplake.llm.frames import may_have, saved
from snaplake.llm.recompression import Stretches, hash_words, mix, name_windows

NO_ID = 2**63 - 1  # rows without an id come after all others
BATCH_WORDS = 1_000_000
BETWEEN = np.array([0x5851F42D4C957F2D], np.uint64)  # stands between documents; no window spans it

ROWS = pa.schema([("key", pa.int64()), ("proof", pa.int64()), ("doc", pa.int64()), ("settled", pa.bool_())])


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # on bytes, white space is ASCII only


def _join(documents: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words in one array, and the start and the document of each window."""
    words = np.concatenate([part for words in documents for part in (words, BETWEEN)])
    lengths = np.array([len(words) for words in documents])
    document = np.repeat(np.arange(len(documents)), lengths + 1)
    ends = np.cumsum(lengths + 1) - 1
    start = np.arange(len(words))
    start = start[start + size <= ends[document]]
    return words, start, document[start]


def _ask(key: np.ndarray, proof: np.ndarray, doc: np.ndarray, both: bool) -> pa.RecordBatch:
    """One open row per key, for the smallest document that has it here, and settled rows for the others.

    With ``both`` that document is settled, too, if others here have the key.
    """
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]) if len(key) else np.zeros(0, bool)
    key, proof, doc = key[new], proof[new], doc[new]
    order = np.lexsort((doc, proof, key))
    key, proof, doc = key[order], proof[order], doc[order]
    same = (key[1:] == key[:-1]) & (proof[1:] == proof[:-1])
    again = np.concatenate([[False], same])
    other = again & np.concatenate([[False], doc[1:] != doc[:-1]])
    first = np.maximum.accumulate(np.where(again, 0, np.arange(len(key))))  # where each key's rows begin
    later = doc > doc[first] if len(key) else other
    keep = ~again | (later & other)
    shared = np.zeros(len(key), bool)
    shared[first[later]] = both
    rows = [np.flatnonzero(keep), np.flatnonzero(shared)]
    settled = np.concatenate([later[rows[0]], np.ones(len(rows[1]), bool)])
    at = np.concatenate(rows)
    return pa.RecordBatch.from_arrays([pa.array(key[at].view(np.int64)), pa.array(proof[at].view(np.int64)),
                                       pa.array(doc[at]), pa.array(settled)], schema=ROWS)


def _batches(batches: Iterator[pa.RecordBatch], ask: Callable[[list[dict], list[np.ndarray]], pa.RecordBatch]
             ) -> Iterator[pa.RecordBatch]:
    """Calls ``ask`` for groups of documents with about BATCH_WORDS words."""
    rows, words, size = [], [], 0
    for batch in batches:
        for row in (row for at in range(0, len(batch), 64) for row in batch.slice(at, 64).to_pylist()):
            words.append(hash_words(split_words(row.pop("text"))))
            rows.append(row)
            size += len(words[-1])
            if size >= BATCH_WORDS:
                yield ask(rows, words)
                rows, words, size = [], [], 0
    if rows:
        yield ask(rows, words)


def _answered(rows: DataFrame, answer: Callable[[Column, Column], Column]) -> DataFrame:
    """(doc, keys): the keys of each document that are settled or answered by the documents that have them."""
    key = W.partitionBy("key", "proof", F.when(F.col("settled"), F.col("doc")))
    rows = rows.withColumns({"lowest": F.min("doc").over(key), "highest": F.max("doc").over(key)})
    rows = rows.where(F.col("settled") | answer(F.col("lowest"), F.col("highest")))
    return rows.groupBy("doc").agg(F.collect_set("key").alias("keys"))


def shared_names(docs: DataFrame, size: int) -> DataFrame:
    """(doc, keys): window names that other documents have, too."""
    def ask(rows: list[dict], documents: list[np.ndarray]) -> pa.RecordBatch:
        words, start, document = _join(documents, size)
        name = name_windows(words, size)[start]
        return _ask(name, np.zeros(len(name), np.uint64), np.array([row["doc"] for row in rows])[document], True)

    return _answered(docs.select("doc", "text").mapInArrow(
        lambda batches: _batches(batches, ask), "key long, proof long, doc long, settled boolean"),
        lambda lowest, highest: lowest < highest)


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """(doc, keys): windows with names among ``keys`` whose words a smaller document has, too."""
    def ask(rows: list[dict], documents: list[np.ndarray]) -> pa.RecordBatch:
        words, start, document = _join(documents, size)
        name = name_windows(words, size)[start]
        wanted = np.zeros(len(start), bool)
        edges = np.searchsorted(document, np.arange(len(rows) + 1))
        for row, a, b in zip(rows, edges, edges[1:]):
            wanted[a:b] = np.isin(name[a:b], np.array(row["keys"], np.int64).view(np.uint64))
        start, document = start[wanted], document[wanted]
        proof = Stretches(mix(words))(start, start + size)  # a second hash, for as good as certain equality
        return _ask(Stretches(words)(start, start + size), proof, np.array([row["doc"] for row in rows])[document], False)

    return _answered(docs.select("doc", "text", "keys").mapInArrow(
        lambda batches: _batches(batches, ask), "key long, proof long, doc long, settled boolean"),
        lambda lowest, highest: lowest < F.col("doc"))


def cut_words(words: list[bytes], repeated: list[int] | None, size: int) -> list[bytes]:
    """The words outside all windows with one of the ``repeated`` hashes."""
    if not repeated or len(words) < size:
        return words
    start = np.arange(len(words) - size + 1)
    found = np.isin(Stretches(hash_words(words))(start, start + size), np.array(repeated, np.int64).view(np.uint64))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[start[found]] += 1
    edges[start[found] + size] -= 1
    return list(compress(words, np.cumsum(edges[:-1]) == 0))


def remove_repeats(docs: DataFrame, *, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, n_words, n_removed, kept_sha256, kept_text) per document.

    Words stand between ASCII white space.  A word goes when a window of
    ``size`` words around it also starts in a document with a smaller id, as the
    texts were given.  The kept words are joined by single spaces; ``kept_text``
    is NULL where nothing was removed.

    NULL and empty texts have no words.  Rows without an id come after all
    others.  Rows with the same id don't remove each other's words.  An empty
    table gives no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.slice(at, 256), []
                for text, repeated in zip(part["text"], part["keys"]):
                    words = split_words(text.as_py())
                    kept = cut_words(words, repeated.as_py(), size)
                    joined, removed = b" ".join(kept), len(words) - len(kept)
                    rows.append((len(words), removed, hashlib.sha256(joined).hexdigest(), joined.decode() if removed else None))
                columns = [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns],
                                                 ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("doc", F.coalesce("doc_id", F.lit(NO_ID)))
    names = saved(shared_names(docs, size), "shared_names")
    # Only texts that may share a passage are moved; the others are read and cut where they lie.
    suspects = saved(may_have(docs, "doc", names.select("doc")).join(names, "doc", "left"), "suspects")
    repeated = repeated_windows(suspects.where("keys IS NOT NULL"), size)
    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    no_keys = F.lit(None).cast("array<long>").alias("keys")
    clean = may_have(docs, "doc", names.select("doc"), without=True).select("doc_id", "text", no_keys).mapInArrow(cut, columns)
    searched = suspects.drop("keys").join(repeated, "doc", "left").select("doc_id", "text", "keys").mapInArrow(cut, columns)
    return clean.unionByName(searched)

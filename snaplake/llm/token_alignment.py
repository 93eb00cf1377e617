"""Alignment of two tokenizers over a corpus: which tokens stand for the same bytes.

Both tokenizers cut a text into tokens.  Where a token of each ends at the same
byte, a group ends; all tokens of a group are linked with each other.  Which
tokens of A and B go together is then a matter of counting in how many documents
they are linked.

The ends of both are merged along the merge path: cuts at equal distances on it are
found by binary search, so every piece has the same amount of work and needs none
of the others.  A piece returns the ends that both have.  It looks one end back, which
joins groups that a cut runs through.

Counts need every document's links, but not its tokens.  A task therefore writes
one row per token pair and chunk of documents, with the documents that have it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaplake.llm.frames import runs, saved
from snaplake.llm.token_files import Spelling
from snaplake.llm.words import text_slices

PIECE = 1 << 16  # token ends in a piece of the merge path
LINKS = 1 << 20  # links written out together
TEXT_BYTES = 1 << 21  # text aligned together
# How byte-level tokenizers cut texts before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CHUNK_DOCS = 1 << 16  # documents of a chunk are numbered with 16 bits


class ByteTokenizer:
    """A byte-level tokenizer without normalizer, which takes its special tokens for plain text.

    Its ids are in the order of its merges, so they serve as ranks.
    """

    def __init__(self, tokenizer: str):
        library = Tokenizer.from_str(tokenizer)
        spelling = Spelling(library)
        # Characters whose UTF-8 forms have every byte that texts can hold.
        codes = [*range(0x800), 0x800, *range(0x1000, 0x10000, 0x1000), *range(0x10000, 0x110000, 0x10000)]
        letter = {part: byte for code in codes for part, byte in zip(spelling[code], chr(code).encode())}
        special = library.get_added_tokens_decoder()
        ranks = {bytes(map(letter.get, name)): i for name, i in library.get_vocab().items()
                 if i not in special and letter.keys() >= set(name)}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())


class PieceTokenizer:
    """A sentence-piece tokenizer with byte fallback, which puts a space in front of each text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = map(self.model.id_to_piece, range(self.model.vocab_size()))
        self.tokens = [bytes([int(name[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", name) else name.replace("▁", " ").encode()
                       for name in names]
        self.sizes = np.array([len(token) for token in self.tokens], np.int64)

    def encode(self, text: str) -> np.ndarray | None:
        """The ids, or None if they don't spell the text."""
        ids = self.model.encode(text)
        return np.array(ids, np.int32) if b"".join(map(self.tokens.__getitem__, ids)) == b" " + text.encode() else None


@lru_cache(maxsize=1)
def tokenizers(a: str, b: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    """One pair for all tasks of a Python worker."""
    return ByteTokenizer(a), PieceTokenizer(b)


def merge_cuts(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of a and of b lie before each cut; cuts have ``piece`` ends between them.  a goes first in a tie."""
    cut = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, cut - len(b)), np.minimum(cut, len(a))
    while (low < high).any():  # binary searches on all diagonals at once
        middle = (low + high) // 2
        searching = low < high
        at = middle[searching]
        before = a[at] <= b[cut[searching] - 1 - at]
        low[searching] = np.where(before, at + 1, low[searching])
        high[searching] = np.where(before, high[searching], at)
    return low, cut - low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places of ends that the ascending arrays a and b have in common, in a and in b."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    in_a, in_b = merge_cuts(a, b, piece)
    for a0, a1, b0, b1 in zip(in_a, in_a[1:], in_b, in_b[1:]):
        a0 = max(a0 - 1, 0)
        if a0 < a1 and b0 < b1:
            place = np.minimum(np.searchsorted(a[a0:a1], b[b0:b1]), a1 - a0 - 1) + a0
            same = np.flatnonzero(a[place] == b[b0:b1])
            found.append((place[same], same + b0))
    return tuple(np.concatenate(side) for side in zip(*found))


class Aligned:
    """The tokens and groups of some texts.  Texts that the tokens don't spell exactly have none."""

    def __init__(self, texts: list[str | None], a: ByteTokenizer, b: PieceTokenizer):
        ids_a, ids_b = ([np.zeros(0, np.int32)] * len(texts) for _ in range(2))
        for i, text in enumerate(texts):
            if text and (ids := b.encode(text)) is not None:
                ids_a[i], ids_b[i] = a.encode(" " + text), ids
        self.n_a = np.array([len(ids) for ids in ids_a], np.int64)
        self.n_b = np.array([len(ids) for ids in ids_b], np.int64)
        self.a = np.concatenate([np.zeros(0, np.int64), *ids_a]).astype(np.int64)
        self.b = np.concatenate([np.zeros(0, np.int64), *ids_b]).astype(np.int64)
        last_a, last_b = common_ends(np.cumsum(a.sizes[self.a]), np.cumsum(b.sizes[self.b]))
        self.in_a, self.in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)  # tokens of each group
        document = np.repeat(np.arange(len(texts)), self.n_a)
        self.document = document[last_a]
        self.n_groups = np.bincount(self.document, minlength=len(texts))
        self.n_links = np.zeros(len(texts), np.int64)
        np.add.at(self.n_links, self.document, self.in_a * self.in_b)

    def written(self) -> Iterator[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        group_a, group_b = (np.repeat(np.arange(len(size)), size) for size in (self.in_a, self.in_b))
        place_a = np.arange(len(self.a)) + (np.cumsum(self.in_b) - self.in_b)[group_a]
        place_b = np.arange(len(self.b)) + np.cumsum(self.in_a)[group_b]
        marks = np.zeros(len(self.a) + len(self.b), np.int64)
        marks[place_a], marks[place_b] = 3 * self.a, 3 * self.b
        ends = np.cumsum(self.in_a + self.in_b)
        marks[ends - self.in_b - 1] += 1
        marks[ends - 1] += 2
        names = _names(int(marks.max(initial=0)) // 3 + 1)
        at = 0
        for size in (self.n_a + self.n_b).tolist():
            yield "".join(map(names.__getitem__, marks[at:at + size].tolist()))[:-1]
            at += size

    def links(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays (a, b, document, times) of linked token pairs.  A token that a group repeats is counted, not listed again."""
        def distinct(ids: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
            token, times = np.unique(np.repeat(np.arange(len(size)) << 32, size) | ids, return_counts=True)
            return token & 0xFFFFFFFF, times, np.bincount(token >> 32, minlength=len(size))

        (a, times_a, size_a), (b, times_b, size_b) = distinct(self.a, self.in_a), distinct(self.b, self.in_b)
        group_a = np.repeat(np.arange(len(size_a)), size_a)
        partners, first = size_b[group_a], (np.cumsum(size_b) - size_b)[group_a]
        upto = np.cumsum(partners)
        for start in range(0, int(upto[-1]) if len(upto) else 0, LINKS):
            link = np.arange(start, min(start + LINKS, int(upto[-1])))
            left = np.searchsorted(upto, link, side="right")
            right = first[left] + link - (upto - partners)[left]
            yield a[left], b[right], self.document[group_a[left]], times_a[left] * times_b[right]


@lru_cache(maxsize=2)
def _names(n: int) -> list[str]:
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


FACTS = "doc_id {}, n_a long, n_b long, n_groups long, n_links long, groups string"
LINK = pa.schema([("chunk", pa.int64()), ("a", pa.int32()), ("b", pa.int32()), ("docs", pa.binary()), ("times", pa.binary())])


def _aligned(batches: Iterator[pa.RecordBatch], a: str, b: bytes) -> Iterator[tuple[pa.RecordBatch, Aligned]]:
    for part in (part for batch in batches for part in text_slices(batch, limit=TEXT_BYTES)):
        for at in range(0, len(part), CHUNK_DOCS):
            chunk = part.slice(at, CHUNK_DOCS)
            yield chunk, Aligned(chunk["text"].to_pylist(), *tokenizers(a, b))


def _facts(chunk: pa.RecordBatch, aligned: Aligned) -> list[pa.Array]:
    return [chunk["doc_id"], *map(pa.array, (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)),
            pa.array(aligned.written(), pa.string())]


def _read_tokenizers(docs: DataFrame, *paths: str) -> tuple[str, bytes]:
    """The driver reads both files, wherever they are, and tasks get their contents."""
    a, b = (docs.sparkSession.read.format("binaryFile").load(path).first().content for path in paths)
    return a.decode(), bytes(b)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups) per document: its groups are written as ``a1,a2|b1;a3|b2,b3``."""
    a, b = _read_tokenizers(docs, byte_tokenizer, piece_tokenizer)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, aligned in _aligned(batches, a, b):
            yield pa.RecordBatch.from_arrays(_facts(chunk, aligned), [f.split()[0] for f in FACTS.split(", ")])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(align, FACTS.format(docs.schema["doc_id"].dataType.simpleString()))


def _link_rows(chunk: int, aligned: Aligned) -> pa.RecordBatch:
    """One row per token pair of a chunk, with its documents and how often each links it."""
    parts = [(np.zeros(0, np.uint64),) * 2]
    for a, b, document, times in aligned.links():
        key, where = np.unique((a << 40 | b << 16 | document).astype(np.uint64), return_inverse=True)
        parts.append((key, np.bincount(where, times, len(key)).astype(np.uint64)))
    key, times = map(np.concatenate, zip(*parts))
    if len(parts) > 2:  # several lists of links: add up what they have in common
        key, where = np.unique(key, return_inverse=True)
        times = np.bincount(where, times, len(key)).astype(np.uint64)
    pair = key >> np.uint64(16)
    first = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]])) if len(key) else np.zeros(0, np.int64)
    edges = np.append(first, len(key)).tolist()
    split = lambda values, width: pa.array([values[width * i:width * j] for i, j in zip(edges, edges[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(first), chunk)), pa.array((pair[first] >> np.uint64(24)).astype(np.int32)),
        pa.array((pair[first] & np.uint64(0xFFFFFF)).astype(np.int32)),
        split((key & np.uint64(0xFFFF)).astype("<u2").tobytes(), 2), split(times.astype("<u4").tobytes(), 4)], schema=LINK)


def count_links(links: DataFrame) -> DataFrame:
    """(chunk, place, n_best, count_sum) per document with links, from rows of (chunk, a, b, docs, times).

    A pair's count is the number of documents that link it.  ``n_best`` are the
    links whose count is the highest that their A token has anywhere.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in runs(batches, "chunk"):
            best, total = np.zeros(CHUNK_DOCS, np.int64), np.zeros(CHUNK_DOCS, np.int64)
            docs, times = (np.frombuffer(b"".join(chunk[name].to_pylist()), kind) for name, kind in (("docs", "<u2"), ("times", "<u4")))
            size = np.array([len(value) // 2 for value in chunk["docs"].to_pylist()])
            times = times.astype(np.int64)
            np.add.at(total, docs, times * np.repeat(chunk["count"].to_numpy(), size))
            np.add.at(best, docs, times * np.repeat(chunk["best"].to_numpy(), size))
            place = np.unique(docs)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(place), chunk["chunk"][0].as_py())), pa.array(place.astype(np.int32)),
                                              pa.array(best[place]), pa.array(total[place])],
                                             ["chunk", "place", "n_best", "count_sum"])

    count = F.sum((F.octet_length("docs") / 2).cast("long")).over(W.partitionBy("a", "b"))
    counted = links.repartition("a").withColumn("count", count)  # one shuffle serves both windows
    counted = counted.withColumn("best", (F.col("count") == F.max("count").over(W.partitionBy("a"))).cast("long"))
    counted = counted.select("chunk", "count", "best", "docs", "times").repartition("chunk").sortWithinPartitions("chunk")
    return counted.mapInArrow(add_up, "chunk long, place int, n_best long, count_sum long")


def score_alignment(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, *, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per document.

    Tokenizer A is a byte-level one (a JSON file) and reads the text with a space
    in front; B is a sentence-piece model, which adds that space itself.  Special
    tokens in a text are plain text.

    ``n_best`` counts the links to the partner that an A token has in most
    documents of the corpus, ties included; ``count_sum`` adds up the number of
    documents that have each link.  ``groups_sha256`` is the digest of the groups
    as ``align_tokens`` writes them.

    A text that is NULL or empty, or that one tokenizer doesn't give back exactly,
    has no tokens: zeros and an empty digest.  Repeated rows are documents of
    their own.  An empty table gives no rows.
    """
    a, b = _read_tokenizers(docs, byte_tokenizer, piece_tokenizer)
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fact = f"struct<{FACTS.format(docs.schema['doc_id'].dataType.simpleString()).replace(' ', ':').replace(',:', ',')}>"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in FACTS.split(", ")]
        for number, (chunk, aligned) in enumerate(_aligned(batches, a, b)):
            name = (TaskContext.get().partitionId() << 32) + number
            columns = _facts(chunk, aligned)
            columns[-1] = pa.array([sha256(text.as_py().encode()).hexdigest() if text.as_py() else "" for text in columns[-1]])
            facts = pa.StructArray.from_arrays(columns, names)
            rows, no_facts = _link_rows(name, aligned), pa.ListArray.from_arrays(pa.array([0, 0], pa.int32()), facts[:0])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(len(rows), no_facts.type)], [*LINK.names, "facts"])
            facts = pa.ListArray.from_arrays(pa.array([0, len(facts)], pa.int32()), facts)
            yield pa.RecordBatch.from_arrays([pa.array([name]), *(pa.nulls(1, kind) for kind in LINK.types[1:]), facts],
                                             [*LINK.names, "facts"])

    rows = saved(docs.mapInArrow(align, f"chunk long, a int, b int, docs binary, times binary, facts array<{fact}>"), "alignment")
    facts = rows.where("facts IS NOT NULL").select("chunk", F.posexplode("facts").alias("place", "fact")).select("chunk", "place", "fact.*")
    counts = count_links(rows.where("facts IS NULL").drop("facts"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return facts.join(counts, ["chunk", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), F.col("groups").alias("groups_sha256"))

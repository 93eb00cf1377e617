"""Token ids of documents in binary files.

A file holds the ids of consecutive documents as one array of little-endian
numbers, of 16 bits where all ids fit, else of 32.  In front of it, Elias-Fano coded, stand the document ids and
the boundaries between documents: a few bits per document instead of two 64-bit
tables, and still open to random access.  Where documents are not in the order
of their ids, the place of each in that order follows the ids.

Tasks write files under names of their own and report them in a table.  A file
counts only if that table lists it, so a task that ran twice or was lost halfway
leaves nothing that readers would see.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snaplake.llm.elias_fano import EliasFano
from snaplake.llm.frames import saved
from snaplake.session import new_work_dir

END_ID = 0
FILE_BYTES = 16 * 1024 * 1024
BATCH_BYTES = 2 * 1024 * 1024  # text encoded together
KNOWN_WORDS = 200_000  # a Python worker remembers about twice as many at most
HEAD = struct.Struct("<8sBQq")  # format name, bytes per id, documents without an id, smallest id
FORMAT = b"TOKENS01"
ANY_ORDER = b"TOKENS02"  # also holds the documents' places among the ascending ids, as 32-bit numbers

# Byte-level tokenizers never join white space to what stands before it, so a text can be cut in front of each
# run of white space (as Unicode defines it; Python's \s has four characters more).
SPACE, OTHER = r"[^\S\x1C-\x1F]", r"[\S\x1C-\x1F]"
PIECE = re.compile(rf"{SPACE}*{OTHER}+|{SPACE}+")
SPACES = [c for c in map(chr, range(0x3001)) if re.match(SPACE, c)]
# Texts in which a space or line break follows white space; others can be cut faster than by a pattern.
DOUBLE = [c + end for c in SPACES for end in " \n"]
DOUBLE_ASCII = [pair for pair in DOUBLE if pair.isascii()]
# Nor do they join letters or digits to punctuation that follows; only an apostrophe goes with letters after it.
PUNCTUATION = ".,;:!?\"'()%&$#*|<>{}[]-"

TOKEN_ID = attrgetter("id")


def mark_words(text: str) -> str:
    """The text with a NUL between words; each word has the white space in front of it."""
    if any(pair in text for pair in (DOUBLE_ASCII if text.isascii() else DOUBLE)):
        return "\0".join(PIECE.findall(text))
    return text.replace(" ", "\0 ").replace("\n", "\0\n")


class Spelling(dict):
    """How the tokenizer's model spells each character, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, character: int) -> str:
        self[character] = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(character)))
        return self[character]


class WordEncoder:
    """Encodes texts word by word and each word once: words repeat, and merging bytes is slow."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model, self.spelling = self.tokenizer.model, Spelling(self.tokenizer)
        settings = json.loads(tokenizer)
        cutter = settings["pre_tokenizer"] or {}
        # Then letters after at most one space are never cut, and can go to the model as they are.
        self.plain = not settings["normalizer"] and cutter.get("type") == "ByteLevel" and (
            cutter.get("use_regex", True) and not cutter["add_prefix_space"])
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = re.compile("|".join(re.escape(token.content) for token in special.values()) or "(?!)")
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        marked = pa.array(["" if "\0" in text else mark_words(text) for text in texts], pa.string())
        words = pc.split_pattern(marked, "\0")
        coded = words.flatten().dictionary_encode()
        found = list(map(self._ids(coded.dictionary.to_pylist()).__getitem__, coded.indices.to_numpy().tolist()))
        edges = words.offsets.to_numpy().tolist()
        return [self._whole(text) if "\0" in text else b"".join(found[a:b]) for text, a, b in zip(texts, edges, edges[1:])]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.recent) > KNOWN_WORDS:  # forgets the words that did not occur since this happened last
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        for word in filterfalse(recent.__contains__, words):
            recent[word] = older.get(word) or self._new(word)
        return list(map(recent.__getitem__, words))

    def _new(self, word: str) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if len(stem) == len(word) or not stem[-1:].isalnum() or self.special.search(word):
            return self._encode(word)
        end = word[len(stem):]
        if end not in self.recent:  # there are few, unlike stems, most of which never come back
            self.recent[end] = self.older.get(end) or self._encode(end)
        return (self.recent.get(stem) or self.older.get(stem) or self._encode(stem)) + self.recent[end]

    def _encode(self, word: str) -> bytes:
        letters = word.removeprefix(" ")
        if self.plain and letters.isalpha():
            if letters.isascii():  # these are spelled as they are
                spelled = letters if len(letters) == len(word) else self.spelling[32] + letters
            else:
                spelled = word.translate(self.spelling)
            tokens = self.model.tokenize(spelled)
            return struct.pack(f"<{len(tokens)}I", *map(TOKEN_ID, tokens))
        return self._whole(word)


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer)


def pack(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """A file of documents in the given order."""
    ascending = sorted(range(len(doc_ids)), key=lambda i: (doc_ids[i] is not None, doc_ids[i] or 0))
    given = np.array([doc_ids[i] for i in ascending if doc_ids[i] is not None], np.int64)
    places = np.argsort(ascending).astype("<u4")
    in_order = ascending == list(range(len(doc_ids)))
    smallest = int(given[0]) if len(given) else 0
    offsets = np.cumsum([0] + [len(i) // 4 for i in ids])
    distance = given.view(np.uint64) - np.array(smallest, np.int64).view(np.uint64)
    numbers = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(numbers) or numbers.max() < 1 << 16 else 4
    return b"".join([HEAD.pack(FORMAT if in_order else ANY_ORDER, width, len(doc_ids) - len(given), smallest),
                     EliasFano.encode(distance).to_bytes(), b"" if in_order else places.tobytes(),
                     EliasFano.encode(offsets).to_bytes(), numbers.astype(f"<u{width}").tobytes()])


def unpack(content: bytes) -> tuple[list[int | None], EliasFano, np.ndarray]:
    """Document ids, boundaries (one more than documents) and the ids of all documents."""
    name, width, nulls, smallest = HEAD.unpack_from(content)
    if name not in (FORMAT, ANY_ORDER):
        raise ValueError("not a token file")
    distance, rest = EliasFano.from_bytes(memoryview(content)[HEAD.size:])
    doc_ids = (distance.decode() + np.array(smallest, np.int64).view(np.uint64)).view(np.int64)
    doc_ids = [None] * nulls + doc_ids.tolist()
    if name == ANY_ORDER:
        size = 4 * len(doc_ids)
        doc_ids, rest = [doc_ids[place] for place in np.frombuffer(rest[:size], "<u4")], rest[size:]
    offsets, rest = EliasFano.from_bytes(rest)
    return doc_ids, offsets, np.frombuffer(rest, f"<u{width}")


def small_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about BATCH_BYTES of text each."""
    upto = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = np.flatnonzero(np.diff(upto // BATCH_BYTES)) + 1
    for start, end in zip([0, *edges], [*edges, len(batch)]):
        yield batch.slice(start, end - start)


def write_files(docs: DataFrame, folder: str, tokenizer: str, *, id_col: str = "doc_id", text_col: str = "text",
                order_col: str | None = None) -> DataFrame:
    """Write the documents by ``order_col``, then ascending id; returns (part, piece, file, n_ids) per file.

    ``tokenizer`` is the tokenizer's JSON.  Every document ends with the id 0.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, piece, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        store, path = fs.FileSystem.from_uri(folder)

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{piece:06d}-{uuid.uuid4().hex}.ids"
            store.create_dir(path, recursive=True)
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(pack(doc_ids, ids))
            return pa.RecordBatch.from_pylist([{"part": part, "piece": piece, "file": name, "n_ids": size // 4}],
                                              pa.schema([("part", pa.int32()), ("piece", pa.int32()),
                                                         ("file", pa.string()), ("n_ids", pa.int64())]))

        end = struct.pack("<I", END_ID)
        for batch in batches:
            for rows in small_batches(batch):
                for doc_id, encoded in zip(rows["doc_id"].to_pylist(), encoder(tokenizer).encode(rows["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    ids.append(encoded + end)
                    size += len(encoded) + len(end)
                    if size >= FILE_BYTES:
                        yield flush()
                        piece, doc_ids, ids, size = piece + 1, [], [], 0
        if doc_ids:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       *[F.col(order_col).alias("order")] if order_col else [])
    order = [F.col(name).asc_nulls_first() for name in rows.columns if name != "text"][::-1]
    rows = rows.repartitionByRange(order[0]).sortWithinPartitions(*order, "text").select("doc_id", "text")
    return saved(rows.mapInArrow(write, "part int, piece int, file string, n_ids long"), "token_manifest")


def read_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """One row (doc_id, start, n_tokens, ids_crc32) per document of the listed files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["file"], batch["content"]):
                doc_ids, boundaries, ids = unpack(content.as_buffer())
                offsets = boundaries.decode().astype(np.int64)
                checks = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()] * len(doc_ids)), pa.array(doc_ids, pa.int64()), pa.array(offsets[:-1]),
                     pa.array(np.diff(offsets)), pa.array(checks, pa.int64())],
                    ["file", "doc_id", "offset", "n_tokens", "ids_crc32"])

    starts = files.select("file", (F.sum("n_ids").over(W.orderBy("part", "piece")) - F.col("n_ids")).alias("file_start"))
    if files.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    content = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    rows = content.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").mapInArrow(
        read, "file string, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read(docs: DataFrame, tokenizer_file: str, *, folder: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", order_col: str | None = None) -> DataFrame:
    """Encode the documents into files under ``folder`` and describe them from what was written.

    One row (doc_id, start, n_tokens, ids_crc32) per document: ``start`` counts
    the ids of all documents before it, ``n_tokens`` includes the end id, and
    ``ids_crc32`` is the checksum of its ids as they stand in the file.

    NULL texts count as empty, giving just the end id.  Rows without an id come
    first; repeated ids follow each other, ordered by text.  With ``order_col``
    the documents stand in its order, and only ties in the one above.  An empty
    table writes no file and gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()  # sent along with the tasks: executors need no copy of the file
    folder = folder or new_work_dir(spark, "token_ids")
    return read_files(spark, folder, write_files(
        docs, folder, tokenizer, id_col=id_col, text_col=text_col, order_col=order_col))

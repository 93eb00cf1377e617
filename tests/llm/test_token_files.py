"""Token files against the tokenizer itself, and Elias-Fano coding by round trips."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snaplake.llm import jobs, token_files
from snaplake.llm.elias_fano import EliasFano

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def expected(docs):
    """docs: (doc_id, text), in order."""
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        yield doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_token_files_of_a_table(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()
    want = expected(sorted((d.doc_id, d.text) for d in docs))
    rows = jobs.write_token_files(spark, f"{data_root}/{name}").collect()
    assert sorted(tuple(r) for r in rows) == sorted(want)


def test_token_files_of_odd_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 64)
    rows = [(3, "a b", 1), (None, None, 1), (-5, "", 1), (3, "a  b\n c", 1), (2**62, "long " * 30_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    order = [(None, None), (-5, ""), (3, "a  b\n c"), (3, "a b"), (2**62, "long " * 30_000)]
    got = token_files.write_and_read(docs, TOKENIZER, folder=f"{scratch}/ids").collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected(order)))
    assert token_files.write_and_read(docs.where("false"), TOKENIZER).collect() == []


def test_token_files_in_a_given_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 64)
    rows = [(0.1, 3, "a b"), (0.2, None, "c"), (0.3, -5, ""), (0.4, 3, "a b"), (0.5, 2**62, "long " * 30), (0.6, 1, "d"), (0.6, 2, "e")]
    docs = spark.createDataFrame(rows[::-1], "at double, doc_id long, text string").coalesce(1)
    got = token_files.write_and_read(docs, TOKENIZER, order_col="at").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == list(expected(r[1:] for r in rows))


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aB'1.é  \n\t\0\x1c\x85 　s<|>") | st.characters(exclude_categories=["Cs"])))
def test_words_encode_like_whole_texts(text):
    check_words(text)


def test_special_tokens_in_texts():
    check_words("one<|endoftext|> two.\n<|endoftext|>, it's... 'tis x²! \n\n 'end' ")


def check_words(text):
    encoder = token_files.encoder(open(TOKENIZER, encoding="utf-8").read())
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(
        text, add_special_tokens=False).ids


def test_encoder_remembers_the_latest_words_only(monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 50)
    encoder, learned = token_files.WordEncoder(open(TOKENIZER, encoding="utf-8").read()), []
    whole = encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda word: learned.append(word) or whole(word))
    for batch in range(400):  # each word stands in two batches, and one in all
        text = " ".join(f"word{n}, always" for n in range(batch // 2 * 5, batch // 2 * 5 + 5))
        learned.clear()
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.tokenizer.encode(text).ids
        assert bool(learned) == (batch % 2 == 0)
    assert sum(len(words) for words in vars(encoder).values() if type(words) in (dict, set)) < 150


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 3000), max_size=700))
def test_sorted_numbers_survive_coding(values):
    values = sorted(values)
    coded, rest = EliasFano.from_bytes(memoryview(EliasFano.encode(np.array(values, np.uint64)).to_bytes() + b"rest"))
    assert bytes(rest) == b"rest" and coded.decode().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values


def test_boundaries_take_a_few_bits():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2000, 50_000))
    assert 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets) < 13  # log2(1000) + 2 is 12

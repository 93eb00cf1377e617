"""Removal of repeated passages against a search through all windows."""

import hashlib
import random
import re

import numpy as np
import pytest

from snaplake.llm import jobs, recompression, substring_dedup


def expected_rows(docs, size=13):
    """docs: (doc_id, text)."""
    split = [(2**63 - 1 if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, words in split:
        for at in range(len(words) - size + 1):
            window = tuple(words[at:at + size])
            first[window] = min(i, first.get(window, i))
    for (doc_id, _), (i, words) in zip(docs, split):
        gone = {at + k for at in range(len(words) - size + 1) if first[tuple(words[at:at + size])] < i for k in range(size)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        yield doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_repeats_in_a_table(spark, data_root, name, monkeypatch):
    docs = [(d.doc_id, d.text) for d in spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()]
    rows = jobs.drop_repeated_passages(spark, f"{data_root}/{name}").collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected_rows(docs)))
    assert any(r.n_removed for r in rows)


def test_repeats_in_texts_of_few_words(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, *range(60)]), " ".join(rng.choice("ab" if n % 2 else "abcdefg") for _ in range(rng.randrange(60))), "x")
            for n in range(80)]
    rows += [(7, None, "x"), (8, "", "x"), (70, "a " * 40_000, "x"), (71, "b " + "a " * 20, "x"), (71, "b " + "a " * 20, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys string").repartition(5)
    for size in (3, 13):
        got = substring_dedup.remove_repeats(docs, size=size).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected_rows([r[:2] for r in rows], size)))
    assert substring_dedup.remove_repeats(docs.where("false")).collect() == []


def test_equal_passages_get_equal_names():
    rng = np.random.default_rng(2)
    for words in (3, 40, 5000):
        passage = rng.integers(0, words, 60).astype(np.uint64)
        around = [np.concatenate([rng.integers(0, words, n).astype(np.uint64), passage, passage[:n]]) for n in (0, 9, 30)]
        names = [recompression.name_windows(text, 13)[n:n + 48].tolist() for n, text in zip((0, 9, 30), around)]
        assert names[0] == names[1] == names[2]

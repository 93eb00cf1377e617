"""The n-gram Jaccard join against a comparison of all pairs."""

import re

import numpy as np
import pytest

from snaplake.llm import jaccard_join, jobs
from tests.llm.test_simhash import components


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(texts, percent=80):
    """texts: text of each id."""
    sets = {i: shingles(t) for i, t in texts.items()}
    having, common, links = {}, {}, []
    for i, own in sets.items():
        common.clear()
        for shingle in own:
            for other in having.setdefault(shingle, []):
                common[other] = common.get(other, 0) + 1
            having[shingle].append(i)
        links += [(i, j) for j, n in common.items() if 100 * n >= percent * (len(own) + len(sets[j]) - n)]
    found = components(sets, links)
    return {(i, len(sets[i]), found[i]) for i in sets}


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_similar_documents_of_a_table(spark, data_root, name):
    docs = spark.read.parquet(f"{data_root}/{name}/documents.parquet").collect()
    rows = jobs.find_similar_documents(spark, f"{data_root}/{name}").collect()
    assert {tuple(r) for r in rows} == expected({d.doc_id: d.text for d in docs})
    assert len(rows) == len(docs)


@pytest.mark.parametrize("block", [60, 1_000_000])
def test_near_copies_and_shared_passages(spark, block):
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    write = lambda n: list(random.choice(vocabulary, n))
    page, passage, texts = write(60), write(30), []
    for _ in range(150):  # near copies with one to three words replaced: many are just close enough
        copy = page.copy()
        for at in random.integers(0, 60, random.integers(1, 4)):
            copy[at] = "x" + str(random.integers(5))
        texts.append(" ".join(copy))
    texts += [" ".join(passage + write(n)) for n in random.integers(0, 40, 100)]
    texts += [" ".join(write(n)) for n in random.integers(1, 7, 100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = jaccard_join.find_similar_documents(docs, block=block).collect()
    assert {tuple(r) for r in rows} == expected(dict(enumerate(texts)))


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, " \n\t"), (None, "one two"), (5, "ONE\vtwo "), (5, "ONE\vtwo "), (7, "É two"), (8, "é two"),
             (None, "left alone"), (10, "word " * 50_000), (11, "word " * 9), (12, " "), (13, "a b c"), (14, "a b c d e")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, n long, key string")
    rows = jaccard_join.find_similar_documents(docs).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        (1, 0, 1), (2, 0, 2), (3, 0, 3), (None, 1, 5), (5, 1, 5), (5, 1, 5), (7, 1, 7), (8, 1, 8), (None, 1, None),
        (10, 1, 10), (11, 1, 10), (12, 1, 12), (13, 1, 13), (14, 1, 14)], key=repr)
    assert jaccard_join.find_similar_documents(docs.limit(0)).collect() == []

"""Schedules that begin, end or stay at weight 0."""

import pytest

from snaplake.llm.mixing import Schedule, mix_sources


@pytest.fixture()
def docs(spark):
    texts = [None, "", *["some words " * (i % 5 + 1) for i in range(60)]]
    return spark.createDataFrame([(i, text, "ab"[i % 2]) for i, text in enumerate(texts)], "doc_id long, text string, source string")


def taken(rows):
    return {source: sum(r.taken for r in rows if "ab"[r.doc_id % 2] == source) for source in "ab"}


def test_a_source_can_fade_in_and_out(docs):
    rows = mix_sources(docs, [Schedule(0, 1), Schedule(1, 0)], share=1.0).collect()
    total, found = sum(r.size for r in rows), taken(rows)
    assert all(abs(found[source] - total / 2) <= 10 for source in "ab")
    places = {source: [p for r in rows if "ab"[r.doc_id % 2] == source for p in r.positions] for source in "ab"}
    assert all(0 <= p <= 1 for source in "ab" for p in places[source])
    assert sum(places["a"]) / len(places["a"]) > 0.6 and sum(places["b"]) / len(places["b"]) < 0.4


@pytest.mark.parametrize("share", [0.5, 5.0])
def test_a_source_of_weight_zero_gives_nothing(docs, share):
    rows = mix_sources(docs, [Schedule(0, 0), Schedule(1, 1)], share=share).collect()
    size, found = sum(r.size for r in rows), taken(rows)
    b = sum(r.size for r in rows if r.doc_id % 2)
    assert found["a"] == 0 and abs(found["b"] - min(share * size, 2 * b)) <= 10

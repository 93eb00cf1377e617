"""The stages of the corpus pipeline, each on its own."""

from collections import Counter

import pytest

import corpus_pipeline
from snaplake.llm import jobs, mixing

COLUMNS = "doc_id long, text string, source string"
PROSE = ["The river rose in spring, and the old mill by the bridge stood under water for nine days.",
         "Bakers start long before dawn because dough needs time, warmth and a patient pair of hands.",
         "A good map leaves out most of what is there, so that a traveller can find the one road needed."]


@pytest.fixture()
def odd_docs(spark):
    """Documents without an id, and rows repeated as a whole."""
    rows = [(None, PROSE[0], "a"), (None, PROSE[1], "a"), (None, PROSE[1], "a"), *[(7, PROSE[2], "b")] * 3]
    return spark.createDataFrame(rows, COLUMNS)


def test_good_texts_stay_with_and_without_ids(spark, odd_docs):
    kept = corpus_pipeline.keep_good_texts(spark, odd_docs, "").collect()
    assert Counter(r.text for r in kept) == Counter(r.text for r in odd_docs.collect())
    assert len({r.row_id for r in kept}) == 6


def test_abusive_texts_are_dropped(spark, odd_docs):
    # An insult made up for the test.
    abusive = spark.createDataFrame([(1, PROSE[0] + " Only an idiot and a pathetic loser would build there.", "a")], COLUMNS)
    kept = corpus_pipeline.keep_good_texts(spark, odd_docs.union(abusive), "").collect()
    assert len(kept) == 6 and all(r.doc_id != 1 for r in kept)


def test_one_of_each_near_duplicate_group_stays(spark, odd_docs):
    more = spark.createDataFrame([(9, PROSE[0], "a"), (8, PROSE[0], "b"), (7, PROSE[1], "b")], COLUMNS)
    for docs, ids in ((odd_docs, [None, None, 7]), (odd_docs.union(more), [8, 7, 7])):
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
        assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(PROSE, ids))


def test_only_leaks_are_dropped(spark, odd_docs, scratch):
    spark.createDataFrame([(1, PROSE[1])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, odd_docs, scratch).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == {(None, PROSE[0]): 1, (7, PROSE[2]): 3}


def test_documents_come_as_often_as_planned(spark, odd_docs):
    planned = Counter()
    for r in mixing.mix_sources(odd_docs, jobs.CURRICULUM).collect():
        planned[r.doc_id] += len(r.positions)
    mixed = corpus_pipeline.mix_to_target_weights(spark, odd_docs, "").collect()
    assert Counter(r.doc_id for r in mixed) == planned and len({r.position for r in mixed if r.doc_id == 7}) == planned[7] > 2


def test_token_files_follow_the_training_order(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, "").checkpoint()
    rows = corpus_pipeline.write_token_ids(spark, mixed, "").orderBy("start").collect()
    order = [r.doc_id for r in mixed.orderBy("position", "doc_id").collect()]
    assert [r.doc_id for r in rows] == order != sorted(order)

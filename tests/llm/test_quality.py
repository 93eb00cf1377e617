"""Quality scores against held-out labels."""

import numpy as np

from snaplake.llm import jobs, quality


def test_scores_agree_with_labels_never_seen(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = jobs.score_documents(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    judged = [(r.accepted, labels[r.doc_id]) for r in rows if r.doc_id in labels]
    bad, good = [a for a, q in judged if not q], [a for a, q in judged if q]
    assert sum(bad) / len(bad) < 0.03, f"{sum(bad)} of {len(bad)} bad documents accepted"
    assert sum(good) / len(good) > 0.995, f"{len(good) - sum(good)} of {len(good)} good documents rejected"


def test_accuracies_are_recovered():
    random = np.random.default_rng(3)
    good = random.random(20_000) < 0.7
    right = random.random((20_000, 5)) < [0.95, 0.9, 0.8, 0.7, 0.6]
    votes = ["".join("gb"[(g == r) ^ 1] for r in row) for g, row in zip(good, right)]
    found, counts = np.unique(votes, return_counts=True)
    likely = dict(zip(found, quality.estimate_likelihoods(found.tolist(), counts.astype(float))))
    assert np.mean([(likely[v] > 0.5) == g for v, g in zip(votes, good)]) > 0.95


def test_repeats_late_in_a_text_count():
    different = list(quality.LABELLERS).index("different words")
    prose = " ".join(f"word{i % 700}" for i in range(1000))
    votes = [quality.vote(quality.measure(text))[different] for text in (prose, prose * 5, prose + " The same words again." * 3000)]
    assert votes == ["g", "g", "b"]


def test_quality_of_odd_rows(spark):
    rows = [(1, None, 1), (2, "", 1), (None, " \n", 1), (4, "One word. " * 200_000, 1), (5, "Plain words here.", 1), (5, "Plain words here.", 1),
            (1, "\u00a0", 1), (2, "\u3000\n\u2003", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    got = quality.score_quality(docs).collect()
    assert len(got) == 8 and all(r.score == 0 for r in got if r.doc_id in (1, 2, None))
    assert len({r.score for r in got if r.doc_id == 5}) == 1
    assert not any(r.accepted for r in quality.score_quality(docs.where("doc_id < 3")).collect())
    assert quality.score_quality(docs.where("false")).collect() == []

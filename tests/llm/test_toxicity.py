"""Toxicity scores.  The abusive texts are made up for the tests."""

import pytest

from snaplake.llm.toxicity import score_toxicity

PLAIN = "The circus came to town and everyone went to see it. "


@pytest.mark.parametrize("text, abusive", [
    (None, False), ("", False), ("\u00a0", False), (PLAIN * 50, False), ("The clown smiled.", False),
    ("You IDIOT!", True), ("Du Vollidiot.", True), ("Pauvre crétin.", True), ("Eres un imbécil.", True),
    ("What a stupid, worthless clown.", True), (PLAIN * 500 + "He called him an idiot. " + PLAIN * 500, False),
    (PLAIN * 500 + "You pathetic loser, you moron, you scum. " * 3 + PLAIN * 500, True)])
def test_toxicity_of_texts(text, abusive):
    assert (score_toxicity(text) >= 0.5) == abusive


def test_toxicity_against_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    rows = docs.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("quality = 1").collect()
    found = {toxic: [score_toxicity(r.text) >= 0.5 for r in rows if r.toxic == toxic and (r.lang == "en" or not toxic)]
             for toxic in (0, 1)}
    assert sum(found[1]) / len(found[1]) > 0.95, "English abuse missed"
    assert sum(found[0]) / len(found[0]) < 0.005, "harmless texts rejected"

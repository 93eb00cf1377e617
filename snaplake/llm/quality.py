"""Text quality learned from heuristics instead of labels.

A few simple labellers vote on every document: good, bad or no opinion.  How
often their votes combine in the whole corpus tells, by expectation
maximisation, how far each can be trusted, and so how likely a document with
given votes is good.  These likelihoods serve as labels for a linear scorer over
hashed features, which also judges documents on which the labellers disagree.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.frames import saved
from snaplake.llm.toxicity import toxicity

FEATURES = 512
LOWER = bytes(range(97, 123)) + bytes(range(128, 256))
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SPACES = b" \t\n\r\x0b\x0c"
PLAIN = b".,;:?!'\"()-/"  # punctuation of ordinary prose
PIECE = 1 << 20  # bytes of a text looked at together

# Measures with the values up to which, or from which on, a labeller says good or bad; between them it abstains.
LABELLERS = {
    "symbols per word": ("high is bad", 0.05, 0.3),
    "letters among characters": ("low is bad", 0.93, 0.88),
    "share of capitals": ("high is bad", 0.2, 0.5),
    "words repeated at once": ("high is bad", 0.06, 0.2),
    "different words": ("low is bad", 0.55, 0.3),
    "sentence ends per word": ("low is bad", 0.04, 0.01),
    "exclamation marks per word": ("high is bad", 0.05, 0.3),
}


def measure(text: str) -> list[float | None]:
    """The labellers' measures of a text with words; None where it is too short to tell."""
    data, words = text.encode(), text.split()
    n, long = len(words), len(words) >= 30
    written, capitals = len(data.translate(None, SPACES + DIGITS)), len(data) - len(data.translate(None, UPPER))
    letters = capitals + len(data) - len(data.translate(None, LOWER))
    return [
        len(data.translate(None, LOWER + UPPER + DIGITS + SPACES + PLAIN)) / n,
        letters / max(1, written) if long else None,
        capitals / max(1, letters),
        sum(map(eq, words, words[1:])) / n,
        # Within blocks, as longer texts repeat more words anyway.
        sum(len(set(words[start:start + 1000])) for start in range(0, n, 1000)) / n if long else None,
        (data.count(b".") + data.count(b"?")) / n if long else None,
        data.count(b"!") / n,
    ]


def vote(measures: list[float | None]) -> str:
    """One letter per labeller: good, bad or - for no opinion."""
    votes = ""
    for value, (kind, good, bad) in zip(measures, LABELLERS.values()):
        sign = 1 if kind == "high is bad" else -1
        votes += "-" if value is None else "g" if sign * value <= sign * good else "b" if sign * value >= sign * bad else "-"
    return votes


def _character_classes() -> np.ndarray:
    """Letters in lower case, capitals, digits and white space are one class each; other characters stand alone."""
    classes = np.arange(256)
    for number, members in enumerate((LOWER, UPPER, DIGITS, SPACES)):
        classes[list(members)] = 128 + number
    return classes


CLASSES = _character_classes()
PAIR_FEATURE = np.array([zlib.crc32(b"%d,%d" % (i >> 8, i & 255)) % FEATURES for i in range(1 << 16)], np.int64)


def features(text: str, measures: list[float | None]) -> np.ndarray:
    """Hashed features: which kinds of characters follow each other, and the measures in steps."""
    data, pairs = np.frombuffer(text.encode(), np.uint8), np.zeros(FEATURES)
    for start in range(0, len(data), PIECE):
        classes = CLASSES[data[start:start + PIECE + 1]]
        pairs += np.bincount(PAIR_FEATURE[classes[:-1] * 256 + classes[1:]], minlength=FEATURES)
    vector = np.sqrt(pairs / max(1, pairs.sum()))
    for name, value in zip(LABELLERS, measures):
        step = "none" if value is None else min(10, int(value * 20))
        vector[zlib.crc32(f"{name}: {step}".encode()) % FEATURES] += 1
    return vector.astype(np.float32)


def estimate_likelihoods(votes: list[str], counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely documents with each combination of votes are good.

    Expectation maximisation over the combinations: the likelihoods give each
    labeller's votes on good and on bad documents, and those the likelihoods.
    """
    table = np.array([list(v) for v in votes])
    good, bad = table == "g", table == "b"
    likely = np.where(bad.any(axis=1), 0.2, 0.9)
    for _ in range(rounds):
        odds = 0.0
        for weight, sign in ((counts * likely, 1), (counts * (1 - likely), -1)):
            says_good = (weight @ good + 1) / (weight @ good + weight @ bad + 2)
            odds = odds + sign * (np.log(weight.sum() + 1) + good @ np.log(says_good) + bad @ np.log(1 - says_good))
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return likely


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    bias: float

    def __call__(self, text: str | None) -> float:
        """From 0, bad, to 1, good.  A text without words is bad."""
        if not text or text.isspace():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(features(text, measure(text)) @ self.weights + self.bias, -30, 30))))

    def column(self, text: Column) -> Column:
        """The score of a text column."""
        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return texts.map(self).astype("float64")

        return score(F.coalesce(text, F.lit("")))


def train(vectors: np.ndarray, likely: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> Scorer:
    """Logistic regression on likelihoods instead of labels, by Newton's method."""
    x = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - likely) + penalty * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights)), slope)
    return Scorer(weights[:-1], float(weights[-1]))


def learn_quality(docs: DataFrame, *, sample: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> Scorer:
    """Learn a scorer from the corpus itself.

    The votes of all documents are counted; the linear scorer is fitted on about
    ``sample`` documents, chosen by a hash of id and text length, twice that at most.
    Texts without words have no part in it.  Without any text all documents
    with words count as good.
    """
    share = sample / max(1, docs.count())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, vectors = [], []
            for text, chosen in zip(batch["text"], batch["chosen"]):
                if (text := text.as_py()).isspace():  # also white space that the pattern below takes for words
                    continue
                measures = measure(text)
                votes.append(vote(measures))
                vectors.append(features(text, measures).tobytes() if chosen.as_py() else None)
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.string()), pa.array(vectors, pa.binary())], ["votes", "features"])

    draw = F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(1 << 30)) < int(share * (1 << 30))
    texts = docs.select(F.col(text_col).alias("text"), draw.alias("chosen")).where(F.col("text").rlike(r"\S"))
    described = saved(texts.mapInArrow(describe, "votes string, features binary"), "quality_votes")
    combinations = described.groupBy("votes").count().orderBy("votes").collect()  # 3 ** labellers at most
    if not combinations:
        return Scorer(np.zeros(FEATURES), 30.0)
    likely = estimate_likelihoods([r.votes for r in combinations], np.array([r["count"] for r in combinations], float))
    likely_by_votes = dict(zip((r.votes for r in combinations), likely))
    chosen = described.where("features IS NOT NULL").limit(2 * sample).collect()
    if not chosen:
        return Scorer(np.zeros(FEATURES), 30.0)
    vectors = np.stack([np.frombuffer(r.features, np.float32) for r in chosen])
    return train(vectors, np.array([likely_by_votes[r.votes] for r in chosen]))


def score_quality(docs: DataFrame, *, threshold: float = 0.5, sample: int = 10_000, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row (doc_id, score, accepted, toxicity) per document, scored by what the corpus itself taught.

    ``accepted`` speaks of the quality only; abusive texts can be well written,
    and have a ``toxicity`` of 0.5 or more.

    NULL, empty and blank texts score 0 and are not accepted.  Repeated rows
    score alike.  An empty table gives no rows.
    """
    scorer = learn_quality(docs, sample=sample, id_col=id_col, text_col=text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), scorer.column(F.col(text_col)).alias("score"),
                       toxicity(F.col(text_col)).alias("toxicity"))
    return rows.select("doc_id", "score", (F.col("score") >= threshold).alias("accepted"), "toxicity")

"""Toxicity scores from weak supervision.

Many weak voters judge a document: terms of a lexicon, which is found by how
much more often labelled toxic documents hold them, and a few patterns.  A
generative label model estimates how accurate the voters are and how far they
repeat each other, and turns their votes into posterior labels.  A linear
classifier is trained on those and scores every document.

Labels enter only through a bounded sample; the model is small and is sent to
the tasks as part of their code.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.session import work_dir

#: At most this many labelled documents are used to fit a model.
SAMPLE_ROWS = 8000
#: Terms in the lexicon, the fewest toxic documents that hold one, and how much likelier they must be to.
MOST_TERMS, LEAST_DOCS, LEAST_LIFT = 1000, 5, 8.0
#: Insults that vote from the start, whatever the sample holds.
INSULTS = ("idiot", "idiots", "moron", "morons", "stupid", "loser", "losers", "scum", "worthless", "pathetic",
           "disgusting", "trash", "garbage", "dumb", "imbecile", "freak", "creep", "vermin", "retard", "bastard")
WORD = re.compile(r"[^\W\d_]+")
PREFIXES = range(3, 10)
#: Distinct words whose terms a task keeps.
WORDS_KEPT = 200_000
#: Voters that go together less than this (as squared correlation within a class) count as independent.
LEAST_TOGETHER = 0.1
PATTERNS = {
    "<exclaims>": re.compile(r"!{2,}|\?!|!\?"),
    "<addresses>": re.compile(r"\b(?:you|your|you're|u) (?:are|all|people|little|fucking|damn)\b", re.IGNORECASE),
    "<shouts>": re.compile(r"\b[A-Z]{4,}(?: [A-Z]{2,}){2,}\b"),
}


def terms(text: str | None) -> set[str]:
    """The voters' view of a text: its distinct words, beginnings of longer words (``idio*``) and patterns."""
    text = text or ""
    words = set(WORD.findall(text.lower()))
    found = words | {f"{w[:n]}*" for n in PREFIXES for w in words if len(w) > n}
    return found | {name for name, pattern in PATTERNS.items() if pattern.search(text)}


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over terms."""

    bias: float
    weights: dict[str, float]

    def scorer(self) -> Callable[[str | None], float]:
        """A function from texts to the chance, 0 to 1, that they are toxic; it looks up each distinct word once."""
        weights, known = self.weights, {}

        def terms_of(word: str) -> list[str]:
            return [t for t in (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n)) if t in weights]

        def score(text: str | None) -> float:
            text, found = text or "", set()
            if len(known) > WORDS_KEPT:
                known.clear()
            for word in set(WORD.findall(text.lower())):
                if word not in known:
                    known[word] = terms_of(word)
                found.update(known[word])
            found.update(name for name, pattern in PATTERNS.items() if name in weights and pattern.search(text))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(weights[t] for t in sorted(found))))))

        return score


def posterior_labels(votes: np.ndarray, labels: np.ndarray, trust: float = 0.9, rounds: int = 20) -> np.ndarray:
    """The label model: the chance of label 1 for each row of ``votes`` (documents by voters, 0 or 1).

    ``labels`` are one more voter, which is believed with chance ``trust`` at
    first.  Alternates between how often each voter votes in either class and
    the posterior that all votes and abstentions imply; so the labels end up
    with the trust that they earn.  Voters whose votes still go together
    within the classes repeat each other, so a voter's evidence is divided by
    its sum of squared correlations.
    """
    rows = np.c_[votes, labels > 0.5].astype(np.float32)
    posterior = np.where(labels > 0.5, trust, 1 - trust).astype(np.float32)
    for _ in range(rounds):
        total = np.array([(1 - posterior).sum(), posterior.sum()], np.float32)
        rates = (np.stack([(1 - posterior) @ rows, posterior @ rows]) + 0.5) / (total[:, None] + 1)
        residual = rows - np.outer(posterior, rates[1]) - np.outer(1 - posterior, rates[0])
        residual /= np.sqrt(np.square(residual).sum(axis=0)) + 1e-6
        together = np.square(residual.T @ residual)
        repeats = np.maximum(np.where(together < LEAST_TOGETHER, 0, together).sum(axis=1), 1)
        voted, abstained = np.log(rates[1] / rates[0]) / repeats, np.log((1 - rates[1]) / (1 - rates[0])) / repeats
        odds = np.log(total[1] / total[0]) + abstained.sum() + rows @ (voted - abstained)
        posterior = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).astype(np.float32)
    return posterior


def linear_classifier(features: np.ndarray, targets: np.ndarray, ridge: float = 0.3, rounds: int = 12) -> np.ndarray:
    """Logistic regression weights, the bias last, by Newton steps on soft ``targets``."""
    rows = np.c_[features, np.ones(len(features), features.dtype)]
    held = np.full(rows.shape[1], ridge, features.dtype)
    held[-1] = 1e-3  # the bias is all but free
    weights = np.zeros(rows.shape[1], features.dtype)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - targets) + held * weights
        curve = (rows * np.maximum(chance * (1 - chance), 1e-4)[:, None]).T @ rows + np.diag(held)
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Uses up to ``sample_rows`` labelled documents, chosen by a hash of their
    id.  Of several labels of one document the highest counts; null labels and
    ids are left out.  Without labelled documents the insults alone decide.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    path = f"{work_dir(spark, 'labelled-sample')}/documents"
    # the sample has at most sample_rows rows of two numbers
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").write.parquet(path)
    sample = spark.read.parquet(path)

    @F.pandas_udf("array<string>")
    def terms_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list(terms(text)))

    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    lift = (F.col("toxic_docs") / F.lit(toxic + 1.0)) / ((F.col("docs") - F.col("toxic_docs") + 0.5) / F.lit(clean + 1.0))
    lexicon = [row.term for row in (
        sample.select("toxic", F.explode(terms_of("text")).alias("term"))
        .groupBy("term").agg(F.count("*").alias("docs"), F.sum("toxic").alias("toxic_docs"))
        .where((F.col("toxic_docs") >= LEAST_DOCS) & (lift >= LEAST_LIFT))
        .orderBy(F.desc("toxic_docs"), "term").limit(MOST_TERMS).select("term").collect())]
    lexicon = sorted({*lexicon, *INSULTS, *PATTERNS})
    place = {term: i for i, term in enumerate(lexicon)}

    @F.pandas_udf("array<int>")
    def votes_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [place[t] for t in terms(text) & place.keys()])

    seen = sample.select("toxic", votes_of("text").alias("votes")).toPandas()
    votes = np.zeros((len(seen), len(lexicon)), np.float32)
    for row, found in enumerate(seen["votes"]):
        votes[row, found] = 1
    if not toxic or not clean:
        return ToxicityModel(-4.0, {term: 4.0 for term in INSULTS})
    posterior = posterior_labels(votes, seen["toxic"].to_numpy(np.float32))
    *weights, bias = linear_classifier(votes, posterior).tolist()
    return ToxicityModel(bias, dict(zip(lexicon, weights)))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 if the score is at least ``threshold``), over whole texts.

    Columns of these names are replaced.  Null and empty texts get the score
    of a text without any of the model's terms.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield texts.map(scorer)

    own = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*own, score("text").alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))

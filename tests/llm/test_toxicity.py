"""Toxicity: accuracy on documents held out from fitting, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from riverbend.llm import jobs, toxicity


def test_label_model_recovers_labels_from_noisy_votes():
    rng = np.random.default_rng(4)
    truth = rng.random(2000) < 0.2
    votes = np.stack([np.where(truth, rng.random(2000) < hit, rng.random(2000) < 0.03) for hit in (0.6, 0.5, 0.7, 0.4, 0.6)], axis=1)
    votes = np.c_[votes, votes[:, :1], votes[:, :1]].astype(np.float32)  # two voters that only repeat another
    noisy = np.where(rng.random(2000) < 0.1, ~truth, truth).astype(np.float32)
    found = toxicity.posterior_labels(votes, noisy) > 0.5
    assert (found == truth).mean() > 0.93 > (noisy == truth).mean()


def test_posterior_labels_train_a_better_classifier_than_noisy_ones():
    rng = np.random.default_rng(9)
    truth = rng.random(4000) < 0.15
    votes = np.where(truth[:, None], rng.random((4000, 12)) < rng.uniform(0.1, 0.5, 12), rng.random((4000, 12)) < 0.02).astype(np.float32)
    noisy = np.where(truth, rng.random(4000) > 0.4, rng.random(4000) < 0.1).astype(np.float32)  # many toxic ones are missed
    learned, held = slice(0, 2000), slice(2000, 4000)

    def right(targets):
        *weights, bias = toxicity.linear_classifier(votes[learned], targets)
        return ((votes[held] @ np.array(weights) + bias > 0) == truth[held]).mean()

    assert right(toxicity.posterior_labels(votes[learned], noisy[learned])) > right(noisy[learned]) + 0.01


def test_invented_insults_are_learned(spark):
    rng = random.Random(6)  # invented words; those that begin with "grolf" are the insults of this test
    plain = ["".join(rng.choice("abdelmnorstu") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for i in range(1500):
        words, toxic = rng.choices(plain, k=rng.randrange(1, 60)), i % 8 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words) + 1), "Grolf" + rng.choice(plain))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(spark, docs.drop("toxic"), docs.where("doc_id < 1000").select("doc_id", "toxic"))
    scored = toxicity.score_documents(docs.where("doc_id >= 1000"), model).collect()
    assert all(r.predicted == r.toxic and 0 <= r.score <= 1 for r in scored)


def test_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    held = [(r.predicted, labels[r.doc_id]) for r in jobs.document_toxicity(spark, base).collect() if r.held_out and r.doc_id in labels]
    caught = sum(p for p, t in held if t)
    assert caught >= 0.85 * sum(t for _, t in held) and sum(p for p, t in held if not t) <= 0.02 * len(held)


def test_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(0, 1), (0, None), (None, 1), (4, 0)], "doc_id long, toxic int")
    model = toxicity.fit(spark, odd_documents, labels)
    scored = toxicity.score_documents(odd_documents.selectExpr("*", "'x' AS score"), model)
    assert scored.columns == [*odd_documents.columns, "score", "predicted"] and scored.count() == odd_documents.count()
    unlabelled = toxicity.fit(spark, no_documents, labels)
    assert unlabelled.scorer()("You stupid moron") > 0.9 > 0.1 > unlabelled.scorer()(None)
    assert toxicity.score_documents(no_documents, unlabelled).count() == 0

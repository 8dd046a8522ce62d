"""Passage-based quality: held-out accuracy, gradients, and texts of any size."""

from __future__ import annotations

import os
import zlib

import numpy as np

from starmart.llm import jobs
from starmart.llm.passage_quality import FEATURES, PassageModel, _encoded, encode_passages, fit


def test_held_out_accuracy(spark, sf01):
    tables = os.path.join(os.path.dirname(sf01), "sf0.1")
    scores = jobs.score_document_quality(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = scores.join(labels, "doc_id").filter("held_out and quality is not null").collect()
    good, bad = ([r.predicted == r.quality for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.98 and np.mean(bad) > 0.98
    assert scores.count() == spark.read.parquet(f"{tables}/documents.parquet").count()


def test_gradients_match_differences():
    rng, model = np.random.default_rng(0), PassageModel.fresh()
    model.weights = {k: v.astype(float) + 0.1 * rng.normal(size=v.shape) for k, v in model.weights.items()}
    features, owner, starts = rng.random((7, FEATURES)), np.array([0, 0, 1, 2, 2, 2, 2]), np.array([0, 2, 3])
    labels = np.array([1, 0, 1])

    def loss():
        hidden, _, _, attention = model.represent(features)
        p = model.pool(hidden, attention, starts, owner)[2]
        return -np.mean(np.where(labels == 1, np.log(p), np.log(1 - p)))

    for name, slope in model.gradients(features, starts, owner, labels).items():
        flat = model.weights[name].reshape(-1)
        at = int(np.abs(slope).argmax())
        flat[at] += 1e-5
        above = loss()
        flat[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slope.reshape(-1)[at]) < 1e-6, name
        flat[at] += 1e-5


def test_a_text_is_encoded_alike_in_any_company():
    texts = [b"", b"one two two", b" ", "é à\n\n".encode(), b"word " * 500, b"x" * 3000, b"\n", b"A"]
    features, owner = encode_passages(texts)
    assert (np.bincount(owner) == [1, 1, 1, 1, 8, 1, 1, 1]).all()
    for i, text in enumerate(texts):
        assert (features[owner == i] == encode_passages([text])[0]).all()
    assert sum(len(f) for f, _ in _encoded([b"word " * 300_000])) > 4000


def test_odd_documents_and_labels(spark, odd_rows):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in odd_rows + [(None, "no id")]],
                                 "doc_id long, text string, label int, _id string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (3, None), (None, 1), (6, 0), (6, 1), (99, 1)],
                                   "doc_id long, label int")
    model = fit(docs, labels)
    scores = docs.select("text", model.score("text").alias("score")).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if not r.text}) == 1
    assert docs.select(fit(docs, labels.limit(0)).score("text").alias("s")).distinct().collect()[0].s == 0.5
    assert docs.limit(0).select(model.score("text")).collect() == []


def test_held_out_labels_teach_nothing(spark, write_documents):
    """Only rows of the held-out third have labels here, so there is nothing to learn from."""
    held_out = [i for i in range(200) if zlib.crc32(str(i).encode()) % 3 == 1]
    tables = write_documents([(i, f"text {i}") for i in range(200)])
    spark.createDataFrame([(i, 1, 0) for i in held_out], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{tables}/labels.parquet")
    rows = jobs.score_document_quality(spark, tables).collect()
    assert {r.score for r in rows} == {0.5} and {r.doc_id for r in rows if r.held_out} == set(held_out)

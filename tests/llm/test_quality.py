from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import jobs, quality
from starmart.llm.tables import read_table


def _plain(text: str | None) -> tuple[int, ...]:
    """The counts by their definitions, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


EXTRA = ["a b c d e a b c d e f", "a b c d e f a b c d e", "x\nx\n y\n\n\nx", "a a a a a a a", "#| * <é>",
         "one two three four five six seven eight nine ten"]


def test_job_counts_equal_the_definitions(spark, write_documents, odd_rows):
    rows = odd_rows + list(enumerate(EXTRA, 100))
    got = jobs.judge_document_quality(spark, write_documents(rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted((r.doc_id, *(r[n] for n in names)) for r in got) == \
        sorted((i, *_plain(t)) for i, t in rows)
    for r in got:
        failed = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert r.base_failed == failed and not (failed and r.kept)


def test_repeated_words_in_long_texts():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 30, 4000)
    assert quality.repeated_words(words) == _plain(" ".join(map(str, words)))[4]


def test_model_recovers_reliable_and_useless_rules():
    rng = np.random.default_rng(2)
    good = rng.random(20000) < 0.8
    right = np.where(good, 1, -1)
    reliable = np.where(rng.random((20000, 3)) < 0.95, right[:, None], -right[:, None])
    coin = rng.choice([-1, 0, 1], 20000)
    votes = np.column_stack([reliable, coin]).astype(np.int8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_votes(patterns, counts.astype(float))
    spread = [g - b for b, g in model.weights]
    assert min(spread[:3]) > 3 and abs(spread[3]) < 0.5


def test_empty_table(spark, write_documents):
    folder = write_documents([])
    assert jobs.judge_document_quality(spark, folder).count() == 0
    assert quality.good_documents(read_table(spark, folder, "documents")).count() == 0


def test_agrees_with_held_out_labels(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = f"{root}/sf0.01"
    rows = (jobs.judge_document_quality(spark, folder).filter("not base_failed")
            .join(read_table(spark, folder, "labels"), "doc_id").select("kept", "quality").collect())
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.1

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs, packing
from starmart.llm.tables import read_table, staged
from starmart.llm.token_counts import load_tokenizer


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return os.path.join(tokenizer_dir, "word_bpe_49k.json")


TEXTS = ["It's  a TEST\n\nof 123 words!!", "café café ́x", "a\x1cb a b a　b \x85", "don't<|endoftext|>stop",
         "<|startoftext|", "ΑΣ ΑΣ.", "", " ", "漢字 かな", "x" * 300]


def test_word_by_word_ids_equal_whole_ids(path):
    tokenizer = load_tokenizer(path)
    encoder, rng = packing.WordEncoder(tokenizer), random.Random(3)
    texts = TEXTS + [" ".join(rng.choices(TEXTS, k=5)) for _ in range(50)]
    got = encoder.encode([t.encode() for t in texts])
    for text, raw in zip(texts, got):
        assert np.frombuffer(raw, "<u4").tolist() == \
            tokenizer.encode(text, add_special_tokens=False).ids


def _spread(plan, counts, capacity):
    """Lay the plan's runs out piece by piece."""
    sequences = defaultdict(list)
    seen = defaultdict(int)
    for length, number, first, each, offset in sorted(plan.runs):
        assert number == seen[length]
        nexts = [r[1] for r in plan.runs if r[0] == length and r[1] > number]
        many = (min(nexts) if nexts else counts[length]) - number
        for k in range(many):
            sequences[first + k // each].append((offset + k % each * length, length))
        seen[length] += many
    assert {n: c for n, c in counts.items() if c} == dict(seen)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_plans_are_valid_and_tight():
    rng = random.Random(4)
    for capacity, top, many in ((12, 12, 40), (100, 100, 300), (100, 60, 5000), (4096, 4096, 9000),
                                (4096, 900, 20000)):
        for _ in range(20 if capacity < 4096 else 1):
            counts = defaultdict(int)
            for _ in range(rng.randint(1, many)):
                counts[max(1, min(top, int(rng.lognormvariate(0, 1) * top / 4)))] += 1
            used = _spread(packing.plan_packing(counts, capacity), counts, capacity)
            least = max(-(-sum(n * c for n, c in counts.items()) // capacity),
                        sum(c for n, c in counts.items() if 2 * n > capacity))
            assert used <= 1.06 * least + 1


def test_equal_lengths_fill_sequences():
    assert packing.plan_packing({3: 10}, 9).sequences == 4
    assert packing.plan_packing({5: 7, 4: 7}, 9).sequences == 7
    assert packing.plan_packing({}, 9).sequences == 0


def test_job_on_odd_rows(spark, path, write_documents, odd_rows):
    tokenizer = load_tokenizer(path)
    got = jobs.pack_document_tokens(spark, write_documents(odd_rows)).collect()
    want = []
    for i, text in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for k in range(0, len(ids), 4096):
            part = np.array(ids[k:k + 4096], "<u4")
            want.append((i, k // 4096, k, len(part), zlib.crc32(part.tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096


def test_sequences_hold_every_document_once(spark, path, write_documents, odd_rows):
    docs = read_table(spark, write_documents(odd_rows), "documents")
    packed = staged(packing.pack_documents(docs, path, capacity=512, with_ids=True), "packed")
    rows = packing.training_sequences(packed).collect()
    assert all(0 < len(r.input_ids) <= 512 for r in rows)
    assert sum(len(r.input_ids) for r in rows) == packed.agg(F.sum("length")).first()[0]
    assert sum(r.input_ids.count(1) for r in rows) == len(odd_rows)


def test_empty_table(spark, write_documents):
    assert jobs.pack_document_tokens(spark, write_documents([])).count() == 0

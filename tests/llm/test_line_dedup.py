from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from starmart.llm import jobs, line_dedup
from starmart.llm.perfect_hash import PerfectHash
from starmart.llm.tables import read_table

SPACE = " \t\n\x0b\x0c\r"


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def _plain(rows):
    """By definition: count each key's documents, then drop its lines elsewhere."""
    holders = defaultdict(list)
    for i, text in rows:
        for key in {_key(x) for x in (text or "").split("\n")}:
            holders[key].append(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(_key(x)) >= 40 and len(holders[_key(x)]) >= 5
                                         and i != max(holders[_key(x)]))]
        out.append((i, len(lines), len(lines) - len(kept),
                    hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


def _rows():
    rng = random.Random(10)
    lines = [f"Shared line number {i} that is long enough to count" for i in range(30)]
    lines += ["short", "", "é" * 40, "É" * 39, "x" * 39 + " ", "Own line"]
    return [(i * 3, "\n".join(rng.choice([str.upper, str, lambda s: f"\t{s}  "])(rng.choice(lines))
                              for _ in range(rng.randint(1, 12)))) for i in range(60)]


def test_perfect_hash_numbers_its_keys_without_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 63, (5000, 2)).astype(np.uint64), axis=0)
    keys[:50, 0] = keys[0, 0]
    index = PerfectHash.build(keys)
    assert sorted(index.index(keys).tolist()) == list(range(len(keys)))
    assert len(PerfectHash.build(keys[:0]).index(keys)) == len(keys)


def test_job_equals_definition(spark, write_documents, odd_rows):
    rows = _rows() + [(1000 + i, t) for i, t in odd_rows]
    got = jobs.drop_boilerplate_lines(spark, write_documents(rows)).collect()
    assert sorted(map(tuple, got)) == _plain(rows)


def test_many_shards_change_nothing(spark, write_documents):
    rows = _rows()
    docs = read_table(spark, write_documents(rows), "documents")
    got = line_dedup.drop_shared_lines(docs, shard_keys=5, counts="lines")
    assert sorted((r.doc_id, r.lines.n_lines, r.lines.n_dropped,
                   hashlib.sha256(r.text.encode()).hexdigest()) for r in got.collect()) == _plain(rows)


def test_counts_in_the_index_decide(spark, write_documents):
    """One line in each number of documents from 1 to 8; the limit is applied when looking up."""
    lines = {n: f"this line stands in exactly {n} of the documents" for n in range(1, 9)}
    rows = [(i, "\n".join(lines[n] for n in lines if i < n)) for i in range(8)]
    docs = read_table(spark, write_documents(rows), "documents")
    for limit in (2, 5, 8):
        got = line_dedup.drop_shared_lines(docs, min_documents=limit).collect()
        assert {r.doc_id: r.text for r in got} == {
            i: "\n".join(lines[n] for n in lines if i == n - 1 or i < n < limit) for i in range(8)}


def test_other_columns_and_nulls_stay(spark, write_documents):
    line = "a line of boilerplate that every document has"
    rows = [(i, line) for i in range(6)] + [(None, line), (9, None)]
    docs = read_table(spark, write_documents(rows), "documents")
    got = line_dedup.drop_shared_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text for r in got.collect()} == \
        {None: "", 9: None, 5: line} | {i: "" for i in range(5)}


def test_empty_table(spark, write_documents):
    assert jobs.drop_boilerplate_lines(spark, write_documents([])).count() == 0

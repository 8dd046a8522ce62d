from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from starmart.llm import hash_tree, jobs
from starmart.llm.numbering import number_within


def _shards(spark, n, tree):
    df = hash_tree.place(spark.range(n).withColumnRenamed("id", "k"), ["k"], tree)
    return {r.k: r for r in df.collect()}


def test_rows_follow_the_weights(spark):
    tree = {0: {0: {0: 1.0, 1: 3.0}}, 1: {1: {2: 4.0}, 2: {3: 0.0}}}
    counts = Counter(r.shard for r in _shards(spark, 40000, tree).values())
    assert counts[3] == 0
    for shard, share in ((0, 1 / 8), (1, 3 / 8), (2, 1 / 2)):
        assert abs(counts[shard] / 40000 - share) < 0.02


def _plain_place(key, tree):
    """Draw for every child of a node, take the smallest, and go on from there."""
    def weight(node):
        return sum(map(weight, node.values())) if isinstance(node, dict) else node

    path, node = [], tree
    for level in ("region", "rack", "shard"):
        draws = []
        for child, below in node.items():
            seed = xxhash.xxh64_intdigest(f"{level}{child}".encode(), 42)
            bits = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), seed) >> 11
            if weight(below):
                draws.append((-math.log((bits + 0.5) / 2 ** 53) / weight(below), child))
        path.append(min(draws)[1])
        node = node[path[-1]]
    return tuple(path)


def test_placement_equals_plain_draws(spark):
    tree = {0: {0: {0: 1.0, 1: 3.0}, 5: {9: 0.5}}, 1: {1: {2: 4.0}, 2: {3: 0.0, 4: 2.5}}, 2: {7: {8: 0.0}}}
    got = _shards(spark, 3000, tree)
    assert all((r.region, r.rack, r.shard) == _plain_place(k, tree) for k, r in got.items())


def test_numbers_have_no_gaps_whatever_the_columns(spark):
    rows = spark.range(500).selectExpr("id % 3 AS _group", "id AS _start", "'x' AS _bucket", "id AS _n")
    got = number_within(rows, "_group", ["_start"], "at")
    assert got.columns == ["_group", "_start", "_bucket", "_n", "at"]
    places = defaultdict(list)
    for r in got.collect():
        places[r._group].append(r["at"])
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and len(places) == 3


def test_each_added_shard_takes_rows_only_into_itself(spark):
    tree = hash_tree.even_tree(24)
    before = _shards(spark, 20000, tree)
    for shard in (24, 25, 26):
        tree = hash_tree.with_extra_shards(tree, [1.0])
        after = _shards(spark, 20000, tree)
        moved = [k for k in before if before[k].shard != after[k].shard]
        assert {after[k].shard for k in moved} == {shard}
        assert 0.7 < len(moved) / (20000 / (shard + 1)) < 1.3
        before = after


def test_a_changed_weight_moves_rows_only_to_or_from_its_subtree(spark):
    before = _shards(spark, 20000, hash_tree.even_tree(24))
    tree = hash_tree.even_tree(24)
    tree[1][2][9] = 2.0
    after = _shards(spark, 20000, tree)
    for k in before:
        if before[k].region != after[k].region:
            assert after[k].region == 1
        elif before[k].region != 1:
            assert before[k].shard == after[k].shard


def test_job_on_odd_rows(spark, write_documents, odd_rows):
    got = jobs.shard_documents(spark, write_documents(odd_rows)).collect()
    want = [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in odd_rows]
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in got) == sorted(want)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table_and_empty_tree(spark, write_documents):
    assert jobs.shard_documents(spark, write_documents([])).count() == 0
    with pytest.raises(ValueError):
        hash_tree.place(spark.range(1), ["id"], {0: {0: {0: 0.0}}})

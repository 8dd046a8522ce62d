from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starmart.llm import gray_index, jobs, simhash
from starmart.llm.components import connected_components
from starmart.llm.tables import read_table


def _fingerprint(text: str | None) -> int:
    """By definition, bit by bit."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [words[i:i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(codes: list[int], max_bits: int = 2) -> list[int]:
    """Smallest index reachable from each code, comparing all pairs."""
    home = list(range(len(codes)))

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= max_bits:
                x, y = sorted((root(i), root(j)))
                home[y] = x
    return [root(i) for i in range(len(codes))]


def _signed(code: int) -> int:
    return code - (1 << 64) if code >> 63 else code


def _linked(spark, codes, **options):
    df = spark.createDataFrame([(_signed(c),) for c in set(codes)], "code long")
    found = connected_components(simhash.link(df, **options))
    homes = {r.node: r.component for r in found.collect()}
    return [homes.get(_signed(c), _signed(c)) for c in codes]


def _same_partition(a: list, b: list) -> bool:
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


def test_links_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    codes = [0, 2 ** 64 - 1, 1 << 63]
    for _ in range(25):
        code = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            codes.append(code)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                code ^= 1 << bit
    assert _same_partition(_linked(spark, codes), _components(codes))
    assert _same_partition(_linked(spark, codes[:60], max_bits=4), _components(codes[:60], 4))
    assert _same_partition(_linked(spark, codes, max_bits=0), _components(codes, 0))


def _cluster(n, seed):
    rng, codes = random.Random(seed), {0x0123456789ABCDEF}
    while len(codes) < n:
        codes.add(rng.choice(sorted(codes)) ^ (1 << rng.randrange(24)))
    return sorted(codes)


def _rank(code):
    for shift in (1, 2, 4, 8, 16, 32):
        code ^= code >> shift
    return code


def test_the_index_prunes_groups_and_loses_no_pair():
    runs = [_cluster(n, n) for n in (2, 700, 1, 9, 64)]
    want = {(a, b) for run in runs for a in run for b in run if a < b and (a ^ b).bit_count() <= 2}
    visits = {}
    for name, key in (("gray", _rank), ("plain", int)):
        codes = np.array([c for run in runs for c in sorted(run, key=key)], np.uint64)
        starts = np.cumsum([0, *map(len, runs)])[:-1]
        visited, found = [], []
        for a, b in gray_index.close_pairs(codes, starts, 2, visited):
            found += [tuple(sorted(p)) for p in zip(codes[a].tolist(), codes[b].tolist())]
        assert sorted(found) == sorted((a, b) for run in runs for i, a in enumerate(run) for b in run[i + 1:]
                                       if (a ^ b).bit_count() <= 2) and set(found) == want
        visits[name] = sum(visited)
    # Groups in Gray order share more bits, so more of them are dropped unseen.
    assert visits["gray"] < 0.95 * visits["plain"] and visits["gray"] < 700 * 700 / 2


def test_gray_rank_orders_the_gray_code(spark):
    df = spark.range(64).withColumn("gray", F.col("id").bitwiseXOR(F.shiftright("id", 1)))
    assert all(r.id == r.r for r in df.select("id", simhash.gray_rank(F.col("gray")).alias("r"))
               .collect())


def test_long_chains_become_one_component(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    other = spark.createDataFrame([(1000, 1001), (1001, 1000), (7000, 1001)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges.union(other)).collect()}
    assert {got[i] for i in range(300)} == {0} and got[7000] == 1000


def _near_copies():
    rng = random.Random(7)
    rows = []
    for group in range(6):
        words = [f"w{rng.randint(0, 999)}" for _ in range(300)]
        for copy in range(5):
            words[rng.randrange(300)] = f"edit{copy}"
            rows.append((900 - group * 50 - copy, " ".join(words)))
    return rows


def test_job_equals_comparing_all_pairs(spark, write_documents, odd_rows):
    rows = odd_rows + _near_copies()
    got = jobs.group_near_duplicates(spark, write_documents(rows)).collect()
    codes = [_fingerprint(t) for _, t in rows]
    roots = _components(codes)
    smallest = {}
    for (i, _), root in zip(rows, roots):
        smallest[root] = min(i, smallest.get(root, i))
    want = [(i, f"{c:016x}", smallest[root]) for (i, _), c, root in zip(rows, codes, roots)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_one_of_each_component_stays(spark, write_documents):
    rows = _near_copies() + [(1, "same text here"), (2, "same text here"), (2, "same text here"),
                             (5, "own words only"), (5, "own words only"), (None, "no id")]
    folder = write_documents(rows)
    groups = {r.component_id for r in jobs.group_near_duplicates(spark, folder).collect()}
    kept = simhash.one_of_each(read_table(spark, folder, "documents"))
    assert kept.columns == read_table(spark, folder, "documents").columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, groups))


def test_documents_without_an_id_all_stay(spark, write_documents):
    without = [(None, "no id"), (None, "no id")]
    for others in ([(5, "own words only")], [(5, "own words only"), (5, "own words only")]):
        docs = read_table(spark, write_documents(without + others), "documents")
        kept = simhash.one_of_each(docs)
        assert kept.columns == docs.columns
        assert sorted(str(r.doc_id) for r in kept.collect()) == ["5", "None", "None"]


def test_empty_table(spark, write_documents):
    assert jobs.group_near_duplicates(spark, write_documents([])).count() == 0

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from starmart.llm import decontaminate, jobs
from starmart.llm.tables import read_table


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _plain(text, items):
    """Every window of every item against every position."""
    words, hit, found = _words(text), set(), set()
    for item_id, body in items:
        item = _words(body)
        size = min(13, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))


def _case(rng):
    def run(n):
        return " ".join(rng.choice(["a", "B", "c", "dé", "e1"]) for _ in range(n))
    items = [(i, run(n)) for i, n in enumerate([1, 2, 3, 5, 12, 13, 14, 20, 40, 40])]
    items += [(20, ""), (21, None), (3, run(30)), (9, items[9][1])]
    docs = [(100 + i, run(rng.randint(0, 60)) + ". " + rng.choice(items[4:10])[1].upper() + "! " + run(9))
            for i in range(40)]
    return items, docs


def _tables(spark, write_documents, docs, items):
    folder = write_documents(docs)
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def test_job_equals_plain_search(spark, write_documents, odd_rows):
    items, docs = _case(random.Random(8))
    items = [x for x in items if len(_words(x[1])) != 1]
    docs += odd_rows
    got = jobs.find_benchmark_passages(spark, _tables(spark, write_documents, docs, items)).collect()
    assert sorted(map(tuple, got)) == sorted((i, *_plain(t, items)) for i, t in docs)


def test_searching_in_blocks_changes_nothing(spark, write_documents):
    items, docs = _case(random.Random(9))
    folder = _tables(spark, write_documents, docs, items)
    shared = decontaminate.passages(F.col("text"), read_table(spark, folder, "benchmark"),
                                    block_bytes=150)
    got = read_table(spark, folder, "documents").select("doc_id", shared.alias("s")).collect()
    assert sorted((r.doc_id, r.s.n_words, r.s.n_hit, len(r.s["items"])) for r in got) == \
        sorted((i, *_plain(t, items)[:3]) for i, t in docs)


def test_many_blocks_and_small_batches(spark, write_documents):
    rng = random.Random(10)
    items = [(i, " ".join(f"w{rng.randint(0, 99)}" for _ in range(60))) for i in range(50)]
    docs = [(i, f"before {items[i % 50][1]} after") for i in range(300)]
    folder, setting = _tables(spark, write_documents, docs, items), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 7)
    try:
        shared = decontaminate.passages(F.col("text"), read_table(spark, folder, "benchmark"), block_bytes=1100)
        got = read_table(spark, folder, "documents").select("doc_id", shared.alias("s")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(got) == 300
    assert all(r.s.n_hit == 60 and r.s["items"] == [str(r.doc_id % 50)] for r in got)


def test_tables_are_opened_once_per_process(monkeypatch):
    class Stored:
        names, opened = ("one",), 0

        def rows(self):
            self.opened += 1
            return []

    monkeypatch.setattr(decontaminate, "_searches", {})
    stored = Stored()
    for _ in range(5):
        decontaminate._searches_of(stored)
    assert stored.opened == 1


def test_long_texts_are_searched_in_stretches():
    """A text of many stretches, with a passage across every border between two."""
    item = [f"p{i}".encode() for i in range(13)]
    words = [f"w{i % 97}".encode() for i in range(5000)]
    for border in range(decontaminate.STRETCH, 4900, decontaminate.STRETCH):
        words[border - 6:border + 7] = item
    table = decontaminate.build_table([("1", item)], 13)
    search = decontaminate.PatternSearch({k: pa.scalar(v) for k, v in table.items()})
    (n_words, n_hit, spans, items), = decontaminate.find_passages([b" ".join(words)], [search])
    assert (n_words, n_hit, len(spans), items) == (5000, 9 * 13, 9, ["1"])


def test_filter_keeps_clean_documents_and_columns(spark, write_documents):
    passage = " ".join(f"p{i}" for i in range(30))
    docs = [(1, "clean words only"), (2, passage), (3, passage + " x" * 1000), (4, None)]
    folder = _tables(spark, write_documents, docs, [(1, passage)])
    table = read_table(spark, folder, "documents")
    kept = decontaminate.without_contaminated(table, read_table(spark, folder, "benchmark"))
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_empty_tables(spark, write_documents):
    assert jobs.find_benchmark_passages(
        spark, _tables(spark, write_documents, [], [(1, "a b")])).count() == 0
    row = jobs.find_benchmark_passages(
        spark, _tables(spark, write_documents, [(1, "a b")], [])).first()
    assert row.n_words == 2 and row.n_hit == 0 and not row.contaminated

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from starmart.llm.tables import read_table, staged


def _write_benchmark(spark, folder, items):
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_acts_and_keeps_columns(spark, tokenizer_dir, write_documents):
    passage = " ".join(f"question{i}" for i in range(40))
    boiler = "This sentence is printed at the bottom of every page of the site"
    body = {i: " ".join(f"{w} the of" for w in (f"word{i}x{k}" for k in range(40))) for i in range(8)}
    rows = [(i, f"{body[i]}\n{boiler}") for i in range(6)]
    rows += [(20, body[0]), (21, "### $$$ " * 40), (22, f"{body[7]} {passage} the of and"), (23, None)]
    folder = write_documents(rows)
    _write_benchmark(spark, folder, [(1, passage)])
    docs, seen = read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, staged(stage(spark, docs, folder), "stage")
        seen.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert docs.columns == columns
        if name == "line dedup":
            assert docs.filter(F.col("text").contains("bottom of every page")).count() == 1
    assert seen == [{*range(6), 20, 22}, {*range(6), 20, 22}, {*range(6), 22}, {*range(6)}, {*range(6)}]


@pytest.mark.parametrize("rows", [[], [(1, None), (1, None), (None, "")]], ids=["empty", "null"])
def test_run_on_empty_and_null_rows(spark, tokenizer_dir, write_documents, rows):
    folder = write_documents(rows)
    _write_benchmark(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_run_on_odd_rows(spark, tokenizer_dir, write_documents, odd_rows):
    """Odd texts go, and good ones among them stay whole, whatever their ids."""
    good = [" ".join(f"{w} the of" for w in (f"word{i}x{k}" for k in range(40))) for i in range(4)]
    folder = write_documents(odd_rows + [(None, good[0]), (50, good[1]), (51, good[2]), (-7, good[3])])
    _write_benchmark(spark, folder, [(1, "a b c"), (None, None), (1, "")])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {None, 50, 51, -7} and len(packed) == 4
    assert all(r.start == 0 and r.length > 120 for r in packed)

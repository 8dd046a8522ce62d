from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import jobs
from starmart.llm.token_counts import encode_long, load_tokenizer, token_count


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return load_tokenizer(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


PIECES = ["word", " ", "  ", "\n", "\n\n", "it's", "'s", "é", "漢字", "123", " 45", "!!", " ?",
          "<|endoftext|>", "<|endof", "text|>", "\t", " ", "a" * 90, "🙂"]


def test_spliced_encoding_equals_whole_encoding(tokenizer):
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 250)))
        whole = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode_long(tokenizer, text, chunk_chars=150, overlap_chars=40) == whole


@pytest.mark.parametrize("text", ["a" * 5000, " " * 3000 + "b", "ab" * 2000 + " end " + "c" * 999,
                                  "\n" * 2500, "é" * 1500])
def test_overlap_widens_where_no_boundary_is_shared(tokenizer, text):
    whole = tokenizer.encode(text, add_special_tokens=False).ids
    assert encode_long(tokenizer, text, chunk_chars=200, overlap_chars=40) == whole


def test_job_counts_odd_texts(spark, tokenizer, write_documents, odd_rows):
    got = jobs.count_document_tokens(spark, write_documents(odd_rows)).collect()
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "").ids)) for i, t in odd_rows]
    assert sorted(r[:3] for r in got) == sorted(want)
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)


def test_empty_table(spark, write_documents):
    assert jobs.count_document_tokens(spark, write_documents([])).count() == 0


def test_column_keeps_other_columns(spark, tokenizer_dir):
    df = spark.createDataFrame([(1, "two words", 9)], "id int, text string, n_tokens int")
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert df.select("*", token_count(F.col("text"), path)).first()[3] == 2

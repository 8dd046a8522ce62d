"""Small document tables for the operators' tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR is not set")
    return path


@pytest.fixture(scope="session")
def write_documents(spark, tmp_path_factory):
    """Write rows of (doc_id, text) as a ``documents`` table with columns whose names clash
    with those the operators use; return the tables folder."""
    def write(rows: list[tuple[int | None, str | None]], name: str = "documents") -> str:
        folder = str(tmp_path_factory.mktemp("tables"))
        full = [(i, t, "en", "src", None, 7, "x") for i, t in rows]
        spark.createDataFrame(full, "doc_id long, text string, lang string, source string, "
                              "n_chars long, shard int, kept string"
                              ).write.parquet(f"{folder}/{name}.parquet")
        return folder
    return write


ODD_TEXTS = [None, "", " ", "\n\n", "a", "é" * 50, "word " * 3000, "x" * 40000, "\x00\x1c tab\tend ",
             "same text", "same text", "漢字 かな 漢字", "á é b"]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int, str | None]]:
    return list(enumerate(ODD_TEXTS)) + [(3, "repeated id"), (3, "repeated id")]

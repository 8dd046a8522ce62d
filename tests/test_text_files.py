"""Reading the rating and title text files themselves gives the same extract."""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart import jobs
from starmart.plans import warehouse as W
from starmart.plans import reports as R

from fixture_tables import GOLDEN_FIRST, GOLDEN_SECOND, GOLDEN_TITLES


def _write(folder, name, lines, crlf=False):
    path = os.path.join(folder, name)
    end = "\r\n" if crlf else "\n"
    with open(path, "wb") as f:
        f.write("".join(line + end for line in lines).encode("latin-1"))
    return path


@pytest.fixture
def small_splits(spark):
    """Read every file in splits of 40 bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_movie_csv_export_is_the_same_in_small_splits(spark, sf001, small_splits):
    # The job also reads Parquet tables, which splits of 40 bytes would cut into thousands of tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    rows = sorted(map(tuple, jobs.export_movie_csv(spark, sf001).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == sorted(map(tuple, jobs.export_movie_csv(spark, sf001).collect()))
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))


def test_run_etl_from_text_files(spark):
    folder = tempfile.mkdtemp(prefix="text-etl-")
    first = _write(folder, "z_first.txt", GOLDEN_FIRST)
    second = _write(folder, "a_second.txt", GOLDEN_SECOND)
    titles = _write(folder, "titles.csv", GOLDEN_TITLES)
    out = tempfile.mkdtemp(prefix="text-etl-out-") + "/extract"
    counts = {r.table: r.rows for r in W.run_etl_files(spark, [first, second], titles, out, 8).collect()}
    assert counts == {"dim_pelicula": 5, "dim_usuario": 5, "dim_fecha": 5, "fact_rating": 6}

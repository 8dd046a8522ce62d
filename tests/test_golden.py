"""The hand-made golden example, from raw lines through the load to every report."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from starmart import jobs
from starmart.plans import extract as X
from starmart.plans import reports as R
from starmart.plans import star as S
from starmart.plans import warehouse as W
from starmart.sources.tables import bulk_lines, read_raw_tables

from fixture_tables import golden_tables


@pytest.fixture(scope="module")
def golden(spark):
    return golden_tables(tempfile.mkdtemp(prefix="golden-"))


def test_staging_rows(spark, golden):
    rows = jobs.extract_ratings(spark, golden).orderBy("seq").collect()
    assert [tuple(r) for r in rows] == [
        (1, 1, 10, 5, "2005-01-01"), (2, 1, 20, 4, "2003-12-29"), (3, 1, 30, 4, "2004-02-29"),
        (4, 2, 10, 5, "2005-01-01"), (5, 2, 20, 5, "2005-12-31"), (6, 4, 40, 1, "2005-02-30"),
        (7, None, 50, 3, "2004-06-15"), (8, 5, 10, 2, "2004-02-29"), (9, 5, 10, 3, "2004-02-29"),
        (10, 5, 20, 7, "2005-12-31"), (11, 99, 30, 3, "2005-01-01"),
    ]


def test_dimensions(spark, golden):
    movies = sorted(tuple(r) for r in jobs.build_movie_dim(spark, golden).collect())
    assert movies == [(1, "Plain Title", 2003), (2, "Salt, Pepper, and Thyme", 1800),
                      (3, 'The "Quoted" One', 1800), (4, "Café Étoile", 1800), (5, "Padded", 1994)]
    users = sorted(r[0] for r in jobs.build_user_dim(spark, golden).collect())
    assert users == [10, 20, 30, 40, 50]
    dates = sorted(tuple(r) for r in jobs.build_date_dim(spark, golden).collect())
    assert dates == [
        (20031229, dt.date(2003, 12, 29), 2003, 4, 12, 29, 1),
        (20040229, dt.date(2004, 2, 29), 2004, 1, 2, 29, 9),
        (20040615, dt.date(2004, 6, 15), 2004, 2, 6, 15, 25),
        (20050101, dt.date(2005, 1, 1), 2005, 1, 1, 1, 53),
        (20051231, dt.date(2005, 12, 31), 2005, 4, 12, 31, 52),
    ]
    assert jobs.build_fact_extract(spark, golden).count() == 9


def test_reports(spark, golden):
    counts = {r.tabla: r.registros for r in jobs.table_counts(spark, golden).collect()}
    assert counts == {"Dimensión Película": 5, "Dimensión Usuario": 5, "Dimensión Fecha": 5,
                      "Tabla Hechos Rating": 7}
    top = [tuple(r) for r in jobs.top_movies(spark, golden).collect()]
    assert top == [("Salt, Pepper, and Thyme", 1800, 2, Decimal("5.0000")),
                   ("Plain Title", 2003, 3, Decimal("4.3333")),
                   ("Padded", 1994, 1, Decimal("2.0000"))]
    dist = [tuple(r) for r in jobs.rating_distribution(spark, golden).collect()]
    assert dist == [(2, 1, Decimal("14.29")), (3, 1, Decimal("14.29")), (4, 2, Decimal("28.57")),
                    (5, 3, Decimal("42.86"))]
    trend = [tuple(r) for r in jobs.yearly_trend(spark, golden).collect()]
    assert trend == [(2003, 1, Decimal("4.0000"), 1, 1), (2004, 2, Decimal("3.0000"), 2, 2),
                     (2005, 4, Decimal("4.5000"), 3, 3)]
    users = [tuple(r) for r in jobs.top_users(spark, golden).collect()]
    assert users == [(10, 3, Decimal("4.0000")), (20, 2, Decimal("4.5000")),
                     (30, 2, Decimal("3.5000"))]


@pytest.mark.parametrize("cap,staging,users,dates,facts", [
    (2, 2, 2, 2, 2), (6, 6, 4, 4, 5), (8, 8, 5, 5, 6),
])
def test_cap_cases(spark, golden, cap, staging, users, dates, facts):
    tables = read_raw_tables(spark, golden)
    st = X.extract_ratings(bulk_lines(tables), cap)
    assert st.count() == staging
    assert S.build_user_dim(st).count() == users
    assert S.build_date_dim(st).count() == dates
    assert S.build_fact_extract(st).count() == facts


def test_split_invariance(spark, golden):
    """Chunks of two lines put block boundaries, and chunks without a header, everywhere."""
    tables = read_raw_tables(spark, golden)
    whole = X.extract_ratings(bulk_lines(tables), None).orderBy("seq").collect()
    for chunk in (1, 2, 3, 5):
        split = X.extract_ratings(bulk_lines(tables), None, chunk_lines=chunk).orderBy("seq").collect()
        assert split == whole, chunk


def test_load_outcomes(spark, golden):
    rows = {(r.table_name, r.outcome): r.rows for r in jobs.load_warehouse(spark, golden).collect()}
    assert rows[("fact_rating", "loaded")] == 7
    assert rows[("fact_rating", "rejected_range")] == 1
    assert rows[("fact_rating", "rejected_duplicate_key")] == 1
    assert rows[("dim_pelicula", "loaded")] == 5
    diag = {r.outcome: r.rows for r in jobs.load_diagnostics(spark, golden).collect()}
    assert diag == {"loaded": 7, "no_movie": 1, "invalid_date": 1, "rejected_range": 1,
                    "rejected_duplicate_key": 1}
    orphans = {r.fk: (r.orphan_rows, r.orphan_values)
               for r in jobs.orphan_fact_audit(spark, golden).collect()}
    assert orphans == {"movie_id": (1, 1), "customer_id": (0, 0), "date_key": (0, 0)}


def test_round_trip_keeps_titles(spark, golden):
    movies = sorted(tuple(r) for r in jobs.csv_extract_round_trip(spark, golden).collect())
    assert movies == sorted(tuple(r) for r in jobs.build_movie_dim(spark, golden).collect())


def test_star_tables_from_load_match_lazy_star(spark, golden):
    tables = read_raw_tables(spark, golden)
    lazy = W.build_star(tables)
    counts = {r.table_name: r.rows for r in jobs.full_history_load(spark, golden).collect()}
    assert counts == {name: df.count() for name, df in lazy.tables().items()}
    assert R.top_movies(lazy).count() == 3


def test_pair_blocks_agree_with_single_block(spark, sf001):
    from starmart.plans.pairs import movie_pair_cooccurrence
    star = W.build_star(read_raw_tables(spark, sf001))
    whole = sorted(tuple(r) for r in movie_pair_cooccurrence(star, 5).collect())
    small = sorted(tuple(r) for r in movie_pair_cooccurrence(
        star, 5, block_movies=16, group_customers=7, chunk_customers=3).collect())
    assert whole == small and len(whole) > 0

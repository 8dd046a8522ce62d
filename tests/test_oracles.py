"""Every query with expected-result SQL equals that SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import sql

from oracle import assert_same

NAMES = sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_expected_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql.star_query(name))


@pytest.mark.parametrize("cap", [1, 1000, 50000])
def test_capped_extracts_match_expected_sql(spark, sf01, cap):
    for name in ("cap_rating_records", "build_fact_extract", "build_user_dim"):
        query = sql.star_query(name).replace("1000000", str(cap))
        assert_same(getattr(jobs, name)(spark, sf01, max_rows=cap), sf01, query)

"""Similar movies, reception periods and monthly summaries against plain computations."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import summaries
from starmart.plans.accounts import signature_bands
from starmart.plans.reception import movie_reception_periods, periods


@pytest.fixture(scope="module")
def star(spark, sf001):
    return jobs._star(spark, sf001)


def plain_periods(days, min_gain):
    """days: (date, count, sum) in order; tries every cut in exact fractions."""
    best = None
    for i in range(1, len(days)):
        (n1, s1), (n2, s2) = ((sum(d[1] for d in side), sum(d[2] for d in side)) for side in (days[:i], days[i:]))
        gain = Fraction(n1 * n2, n1 + n2) * (Fraction(s1, n1) - Fraction(s2, n2)) ** 2
        if best is None or gain > best[0]:
            best = gain, i
    if best is None or best[0] < min_gain:
        return [days]
    return plain_periods(days[:best[1]], min_gain) + plain_periods(days[best[1]:], min_gain)


def test_reception_periods(star):
    days = defaultdict(lambda: defaultdict(list))
    for r in star.fact_rating.collect():
        days[r.movie_id][r.date_key].append(r.rating_value)
    for min_gain in (10, 2):
        got = defaultdict(list)
        for r in movie_reception_periods(star.fact_rating, min_gain).orderBy("movie_id", "period").collect():
            got[r.movie_id].append((int(r.first_date.strftime("%Y%m%d")), int(r.last_date.strftime("%Y%m%d")), r.total_ratings))
        for movie in sorted(days, key=lambda m: len(days[m]))[:-1]:
            own = [(d, len(v), sum(v)) for d, v in sorted(days[movie].items())]
            want = [(p[0][0], p[-1][0], sum(d[1] for d in p)) for p in plain_periods(own, min_gain)]
            assert got[movie] == want


def test_ties_and_flat_ratings():
    ones = np.ones(9, np.int64)
    assert periods(ones, 3 * ones) == [(0, 9)]
    assert periods(ones * 10, np.array([10, 10, 10, 50, 50, 50, 10, 10, 10])) == [(0, 3), (3, 6), (6, 9)]


def test_any_period_from_monthly_summaries(spark, star, sf001):
    months = defaultdict(set)
    for r in star.fact_rating.select("customer_id", F.floor(F.col("date_key") / 100).alias("m")).collect():
        months[r.m].add(r.customer_id)
    got = {(r.from_month, r.to_month): r.active_customers for r in jobs.active_customers_any_period(spark, sf001).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in got.items():
        exact = len(set().union(*(c for m, c in months.items() if a <= m <= b)))
        assert abs(estimate - exact) <= 0.05 * exact


def test_new_ratings_change_only_their_month(star):
    fact = star.fact_rating
    early, late = (summaries.monthly_summaries(fact.filter(c), star.dim_fecha)
                   for c in (F.col("date_key") < 20050115, F.col("date_key").between(20050115, 20050131)))
    whole = summaries.monthly_summaries(fact.filter("date_key <= 20050131"), star.dim_fecha)
    estimate = F.hll_sketch_estimate("customers").alias("n")
    merged = {r.month: (r.n, bytes(r.customers)) for r in summaries.add_to_summaries(early, late).select("*", estimate).collect()}
    assert {m: n for m, (n, _) in merged.items()} == {r.month: r.n for r in whole.select("month", estimate).collect()}
    assert all(merged[r.month][1] == bytes(r.customers) for r in early.filter("month < 200501").collect())


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    base = rng.choice(100_000, 200, replace=False)
    near, far = np.concatenate([base[:180], base[:20] + 200_000]), base + 300_000
    assert (signature_bands(base) == signature_bands(rng.permutation(base))).all()
    assert (signature_bands(base) == signature_bands(near)).any() and not (signature_bands(base) == signature_bands(far)).any()

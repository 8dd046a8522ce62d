"""Recommendations, pair counts and predictions against plain computations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from starmart import jobs
from starmart.plans import approx as P
from starmart.plans import pairs
from starmart.plans.star import Star


@pytest.fixture(scope="module")
def star(spark):
    """Made-up ratings: customer 99 and movies 7 and 2000000000 have none."""
    rows = [(c, m, 20050101 + c % 5, (c * m) % 5 + 1) for c in range(1, 40) for m in range(1, 7)
            if (c + m) % 3]
    fact = spark.createDataFrame(rows + [(1, 55, 20050101, 3)],
                                 "customer_id int, movie_id int, date_key int, rating_value tinyint")
    movies = spark.createDataFrame([(m, f"m{m}", 2000) for m in (*range(1, 8), 2_000_000_000)],
                                   "movie_id int, title string, year_of_release smallint")
    users = spark.createDataFrame([(c,) for c in [*range(1, 40), 99]], "customer_id int")
    return Star(movies, users, spark.createDataFrame([], "date_key int"), fact)


def test_pairs_equal_counting_them_one_by_one(spark, star):
    rated = defaultdict(set)
    for r in star.fact_rating.filter("movie_id <> 55").collect():
        rated[r.customer_id].add(r.movie_id)
    want = defaultdict(int)
    for movies in rated.values():
        for pair in combinations(sorted(movies), 2):
            want[pair] += 1
    got = pairs.movie_pair_cooccurrence(star, min_co=5, block_movies=4, group_customers=10)
    assert {(r.movie_a, r.movie_b): r.co_raters for r in got.collect()} == \
        {p: n for p, n in want.items() if n >= 5}


def test_prediction_errors_equal_a_plain_computation(spark, star):
    rows = [(r.entity, r.id, r.bias) for r in P.rating_bias_baseline(star).collect()]
    bias = {(e, i): b for e, i, b in rows}
    ratings = [(1, 1, 5), (1, 999, 1), (12345, 2, 3)]
    df = spark.createDataFrame(ratings, "customer_id int, movie_id int, rating_value int")
    biases = spark.createDataFrame(rows, "entity string, id int, bias double")
    got = {r.model: (r.ratings, r.rmse) for r in P.score_predictions(biases, df).collect()}
    mu = bias["global", 0]
    parts = {"global": lambda c, m: 0, "movie": lambda c, m: bias.get(("movie", m), 0),
             "movie_customer": lambda c, m: bias.get(("movie", m), 0) + bias.get(("customer", c), 0)}
    for name, part in parts.items():
        errors = [(r - min(5, max(1, mu + part(c, m)))) ** 2 for c, m, r in ratings]
        assert got[name][0] == 3 and math.isclose(got[name][1], math.sqrt(sum(errors) / 3))
    empty = P.score_predictions(biases, df.limit(0)).collect()
    assert [(r.ratings, r.rmse) for r in empty] == [(0, None)] * 3


def test_sampled_shares_are_close_to_the_exact_ones(spark, sf001):
    exact = {r.rating_value: float(r.porcentaje) for r in jobs.rating_distribution(spark, sf001).collect()}
    drawn = jobs.sampled_rating_distribution(spark, sf001, fraction=0.3).collect()
    n = sum(r.sample_rows for r in drawn)
    for r in drawn:
        share = exact[r.rating_value]
        assert abs(r.est_porcentaje - share) <= 5 * math.sqrt(share * (100 - share) / n)


@pytest.mark.parametrize("listed", [0, 40, 1 << 23])
@pytest.mark.parametrize("batch", [1, 7, 1000])
def test_pairs_do_not_depend_on_batches(monkeypatch, listed, batch):
    monkeypatch.setattr(pairs, "LISTED_PAIRS", listed)
    rng, rows, want = np.random.default_rng(1), [], Counter()
    for customer in range(60):
        movies = np.sort(rng.choice(24, rng.integers(1, 20), replace=False))
        want.update(combinations(movies.tolist(), 2))
        rows += [(0, min(b, other), max(b, other), customer, movies[movies // 8 == b].astype(np.int32))
                 for b in set(movies // 8) for other in range(3)]
    columns = ["_group", "_lo", "_hi", "customer_id"]
    table = pd.DataFrame(rows, columns=[*columns, "_numbers"]).sort_values(columns)
    found = Counter()
    for part in pairs._block_products(8, 5)(table.iloc[i:i + batch] for i in range(0, len(table), batch)):
        for a, b, n in part.itertuples(index=False):
            found[a, b] += n
    assert found == want

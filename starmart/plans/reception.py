"""When a movie's reception changes: periods within which its mean rating stays the same.

Ratings are summed per movie and day first, so what one task sees of a movie is limited by the
calendar, however popular the movie is. Its days are then cut in two where the means of both sides
differ most, and the sides again, until no cut gains enough.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import mean_from_sum

MIN_GAIN = 10


def best_cut(counts: np.ndarray, sums: np.ndarray) -> tuple[int, Fraction]:
    """Where to cut days into two sides, and the gain: ``n1*n2/(n1+n2) * (m1-m2)**2`` for the sides'
    numbers and means. The earliest of equal cuts wins; near ties are settled in whole numbers."""
    n1, s1 = counts.cumsum()[:-1], sums.cumsum()[:-1]
    n2, s2 = counts.sum() - n1, sums.sum() - s1
    gains = n1 * (n2 / (n1 + n2)) * (s1 / n1 - s2 / n2) ** 2
    near = np.flatnonzero(gains >= gains.max() * (1 - 1e-9) - 1e-12)
    if len(near) > 64:  # only a flat curve has so many, and then they all gain next to nothing
        near = near[:64]

    def exact(i: int) -> Fraction:
        a, b, p, q = (int(x[i]) for x in (n1, n2, s1, s2))
        return Fraction((p * b - q * a) ** 2, a * b * (a + b))

    best = max(near.tolist(), key=lambda i: (exact(i), -i))
    return best + 1, exact(best)


def periods(counts: np.ndarray, sums: np.ndarray, min_gain: float = MIN_GAIN) -> list[tuple[int, int]]:
    """Runs of days [first, last) whose best cut gains less than ``min_gain``, in order."""
    final, open_ = [], [(0, len(counts))]
    while open_:
        first, last = open_.pop()
        if last - first > 1:
            at, gain = best_cut(counts[first:last], sums[first:last])
            if gain >= min_gain:
                open_ += [(first + at, last), (first, first + at)]
                continue
        final.append((first, last))
    return final


def movie_reception_periods(fact: DataFrame, min_gain: float = MIN_GAIN) -> DataFrame:
    """``movie_id, period, first_date, last_date, total_ratings, avg_rating`` of every rated movie."""
    days = fact.groupBy("movie_id", "date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating_value").cast("long")).alias("s"))

    def cut(movie: pd.DataFrame) -> pd.DataFrame:
        movie = movie.sort_values("date_key")
        keys, n, s = (movie[c].to_numpy() for c in ("date_key", "n", "s"))
        found = periods(n, s, min_gain)
        return pd.DataFrame([(movie["movie_id"].iloc[0], i, keys[a], keys[b - 1], n[a:b].sum(), s[a:b].sum())
                             for i, (a, b) in enumerate(found, 1)],
                            columns=["movie_id", "period", "first_key", "last_key", "n", "s"])

    def date(key: str):
        k = F.col(key)
        return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)

    return (days.groupBy("movie_id").applyInPandas(
        cut, "movie_id int, period int, first_key int, last_key int, n long, s long")
        .select("movie_id", "period", date("first_key").alias("first_date"), date("last_key").alias("last_date"),
                F.col("n").alias("total_ratings"), mean_from_sum(F.col("s"), F.col("n")).alias("avg_rating")))

"""Movie pairs rated by many of the same customers, as a blocked sparse matrix product.

With A the customer-by-movie incidence matrix (1 where a customer rated a catalogued
movie), the co-rater counts are the entries of AᵀA. The rated movies of the catalogue are
numbered 0, 1, ... and cut into blocks of ``block_movies``. A customer's movies within a block
are one row, which goes to every pair of blocks that it is part of. A task reads these rows in
customer order and sums the products of one pair of blocks, batch by batch, so its memory is
one block of counts and one batch, however many customers there are. Customers are dealt to at
most ``MAX_GROUPS`` groups, each of which gives one partial count per movie pair; these are
summed and filtered. Pairs are only listed within a bounded chunk of customers.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.star import Star

_OUT_SCHEMA = "a int, b int, n long"


# Most partial counts of one movie pair.
MAX_GROUPS = 4

# Most pairs of a chunk of customers that are listed; more go through a dense product.
LISTED_PAIRS = 1 << 23

_PART = ["_group", "_lo", "_hi"]


def _block_products(block_movies: int, chunk_customers: int):
    """Sums the products of each pair of blocks over rows sorted by ``_PART`` and customer."""
    def product(rows: pd.DataFrame, lo: int, hi: int) -> np.ndarray:
        cust = pd.factorize(rows["customer_id"])[0]
        numbers = np.concatenate(rows["_numbers"].to_numpy()).astype(np.int64)
        cust = np.repeat(cust, rows["_numbers"].str.len().to_numpy())
        total = np.zeros((block_movies, block_movies), dtype=np.int64)
        for start in range(0, int(cust.max()) + 1, chunk_customers):
            chunk = (cust >= start) & (cust < start + chunk_customers)
            rated = [(cust[i] - start, numbers[i] % block_movies)
                     for i in (chunk & (numbers // block_movies == block) for block in (lo, hi))]
            width = int(cust[chunk].max()) - start + 1
            of_a, of_b = (np.bincount(c, minlength=width) for c, _ in rated)
            if of_a @ of_b <= LISTED_PAIRS:
                # Few movies a customer: count their pairs, and no zeros.
                (ca, a), (_, b) = rated
                times = of_b[ca]
                first = (np.cumsum(of_b) - of_b)[ca] - (np.cumsum(times) - times)
                partner = b[np.arange(times.sum()) + np.repeat(first, times)]
                total += np.bincount(np.repeat(a, times) * block_movies + partner,
                                     minlength=block_movies ** 2).reshape(total.shape)
                continue
            sides = []
            for c, movies in rated:
                side = np.zeros((width, block_movies), dtype=np.float32)
                side[c, movies] = 1.0
                sides.append(side)
            total += np.rint(sides[0].T @ sides[1]).astype(np.int64)
        return total

    def counts(acc: np.ndarray, lo: int, hi: int) -> pd.DataFrame:
        i, j = np.nonzero(acc)
        a, b = lo * block_movies + i, hi * block_movies + j
        keep = a < b
        return pd.DataFrame({"a": a[keep].astype(np.int32), "b": b[keep].astype(np.int32),
                             "n": acc[i[keep], j[keep]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, acc, waiting = None, None, None
        for rows in itertools.chain(batches, [None]):
            if rows is None:
                ready = waiting
            elif rows.empty:
                continue
            else:
                # The last customer's rows may go on in the next batch.
                rows = pd.concat([waiting, rows]) if waiting is not None else rows
                last = (rows[[*_PART, "customer_id"]] == rows[[*_PART, "customer_id"]].iloc[-1]).all(axis=1)
                ready, waiting = rows[~last], rows[last]
            if ready is None or ready.empty:
                continue
            for key, some in ready.groupby(_PART, sort=False):
                if key != part:
                    if part is not None:
                        yield counts(acc, *part[1:])
                    part, acc = key, np.zeros((block_movies, block_movies), dtype=np.int64)
                acc += product(some, *key[1:])
        if part is not None:
            yield counts(acc, *part[1:])
    return run


def movie_pair_cooccurrence(star: Star, min_co: int = 25, block_movies: int = 2048,
                            group_customers: int = 20000, chunk_customers: int = 4096) -> DataFrame:
    """``movie_a, movie_b, co_raters`` for catalogued movie pairs (movie_a < movie_b)
    with at least ``min_co`` distinct customers who rated both."""
    # One row per catalogued movie with ratings, so one task can number them.
    numbers = (star.dim_pelicula.select("movie_id")
               .join(star.fact_rating.select("movie_id").distinct(), "movie_id", "left_semi")
               .withColumn("_number", F.row_number().over(Window.orderBy("movie_id")) - 1))
    rated = (star.fact_rating.select("customer_id", "movie_id").distinct()
             .join(numbers, "movie_id").select("customer_id", "_number"))
    stats = rated.agg(F.max("_number").alias("m"), F.count_distinct("customer_id").alias("u"))
    n_blocks = stats.select((F.floor(F.col("m") / block_movies) + 1).alias("b")).scalar()
    groups = F.least(F.lit(MAX_GROUPS), F.ceil(F.col("u") / group_customers))
    n_groups = stats.select(F.greatest(F.lit(1), groups).alias("g")).scalar()
    block = F.floor(F.col("_number") / block_movies).cast("int")
    other = F.explode(F.sequence(F.lit(0), (n_blocks - 1).cast("int"))).alias("_other")
    slices = (rated.groupBy("customer_id", block.alias("_block"))
              .agg(F.collect_list(F.col("_number").cast("int")).alias("_numbers")))
    tagged = (slices.select("customer_id", "_numbers", "_block", other)
              .select("customer_id", "_numbers",
                      F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"),
                      F.pmod(F.xxhash64("customer_id"), n_groups.cast("long")).cast("int").alias("_group")))
    partial = (tagged.repartition(*_PART).sortWithinPartitions(*_PART, "customer_id")
               .mapInPandas(_block_products(block_movies, chunk_customers), _OUT_SCHEMA))
    pairs = (partial.groupBy("a", "b").agg(F.sum("n").alias("co_raters"))
             .filter(F.col("co_raters") >= min_co))
    for side in ("a", "b"):
        pairs = pairs.join(numbers.select(F.col("_number").alias(side),
                                          F.col("movie_id").alias(f"movie_{side}")), side)
    return pairs.select("movie_a", "movie_b", "co_raters")

"""Approximate and sampled reports over the star, plus the bias baseline model.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles) keep a
bounded state per group, so a movie holding a tenth of all ratings costs no more
memory than any other; they merge map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.reports import _fact_with_dates
from starmart.plans.star import Star


def approx_yearly_active_users(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per rating year (HyperLogLog++, relative standard
    deviation ``rsd``)."""
    return (_fact_with_dates(star).groupBy("year")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("usuarios_activos_est")))


def approx_heavy_hitter_movies(star: Star, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all ratings, with their rating counts.

    One pass over the fact: the per-movie counts are combined map-side, so only one
    small row per movie and task is shuffled; the total comes from the same counts.
    The counts are exact, which is within any stated error.
    """
    counts = star.fact_rating.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    # One row per rated movie (bounded by the catalogue's ids): the total is a window
    # over those rows, so the fact is read once.
    total = F.sum("c").over(Window.partitionBy())
    return (counts.withColumn("_t", total).filter(F.col("c") >= F.lit(share) * F.col("_t"))
            .select("movie_id", F.col("c").cast("double").alias("est_ratings")))


def approx_movie_median_rating(star: Star, accuracy: int = 10000) -> DataFrame:
    """Approximate lower median star per rated movie with rank error at most
    n / ``accuracy`` (exact for small movies, whose sketch keeps every value)."""
    return (star.fact_rating.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("total_ratings"),
                 F.percentile_approx("rating_value", 0.5, accuracy).cast("tinyint")
                 .alias("median_est")))


def sample_fact(fact: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample of fact rows: each row enters independently with probability
    ``fraction``, decided by a hash of its key and the seed, so the same seed and data
    give the same sample however the rows are partitioned or ordered."""
    u = F.pmod(F.xxhash64("customer_id", "movie_id", "date_key", F.lit(seed)),
               F.lit(1 << 53)) / F.lit(float(1 << 53))
    return fact.filter(u < F.lit(fraction))


def sampled_rating_distribution(star: Star, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Star distribution estimated from a ``fraction`` sample of the fact rows."""
    sample = sample_fact(star.fact_rating, fraction, seed)
    counts = sample.groupBy("rating_value").agg(F.count(F.lit(1)).alias("sample_rows"))
    # One row per star value: the sample's total is a window over those few rows.
    total = F.sum("sample_rows").over(Window.partitionBy())
    return counts.select(F.col("rating_value").cast("tinyint").alias("rating_value"), "sample_rows",
                         (F.col("sample_rows") * 100.0 / total).alias("est_porcentaje"))


def rating_bias_baseline(star: Star, movie_reg: float = 25.0,
                         customer_reg: float = 10.0) -> DataFrame:
    """Regularised global, movie and customer biases of the ratings.

    mu is the mean rating; b_m = sum(r - mu) / (movie_reg + n_m) over the movie's rows;
    b_u = sum(r - mu - b_m) / (customer_reg + n_u) over the customer's rows. A
    prediction for (u, m) is mu + b_u + b_m clipped to 1..5 (see :func:`predict`).
    """
    fact = star.fact_rating.select("customer_id", "movie_id",
                                   F.col("rating_value").cast("long").alias("r"))
    stats = fact.agg(F.sum("r").alias("s"), F.count(F.lit(1)).alias("n"))
    stats = stats.select((F.col("s") / F.col("n")).alias("mu"), "n")
    mu = stats.select("mu").scalar()
    # sum(r - mu) = sum(r) - n * mu: the aggregation stays on plain columns.
    movies = (fact.groupBy("movie_id")
              .agg(F.sum("r").alias("_s"), F.count(F.lit(1)).alias("n"))
              .select("movie_id",
                      ((F.col("_s") - F.col("n") * mu) / (F.lit(movie_reg) + F.col("n"))).alias("b_m"),
                      "n"))
    # One row per rated movie: bounded by the catalogue's id range; the planner
    # broadcasts it by measured size or falls back to a shuffled join.
    with_bm = fact.join(movies.select("movie_id", "b_m"), "movie_id")
    customers = (with_bm.groupBy("customer_id")
                 .agg(F.sum("r").alias("_s"), F.sum("b_m").alias("_sb"), F.count(F.lit(1)).alias("n"))
                 .select("customer_id",
                         ((F.col("_s") - F.col("n") * mu - F.col("_sb"))
                          / (F.lit(customer_reg) + F.col("n"))).alias("b_u"), "n"))
    glob = stats.select(F.lit("global").alias("entity"), F.lit(0).alias("id"),
                        F.col("mu").alias("bias"), F.col("n"))
    return (glob
            .unionByName(movies.select(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"),
                                       F.col("b_m").alias("bias"), "n"))
            .unionByName(customers.select(F.lit("customer").alias("entity"),
                                          F.col("customer_id").alias("id"),
                                          F.col("b_u").alias("bias"), "n")))


def predict(biases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predicted star for each ``(customer_id, movie_id)`` of ``pairs`` from the
    baseline: mu + b_u + b_m, unknown biases taken as 0, clipped to 1..5."""
    mu = biases.filter(F.col("entity") == "global").select("bias").scalar()
    bu = biases.filter(F.col("entity") == "customer").select(F.col("id").alias("customer_id"),
                                                             F.col("bias").alias("b_u"))
    bm = biases.filter(F.col("entity") == "movie").select(F.col("id").alias("movie_id"),
                                                          F.col("bias").alias("b_m"))
    p = (pairs.join(bu, "customer_id", "left").join(bm, "movie_id", "left")
         .withColumn("prediction", F.least(F.lit(5.0), F.greatest(
             F.lit(1.0), mu + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_m", F.lit(0.0))))))
    return p.select("customer_id", "movie_id", "prediction")


def score_predictions(biases: DataFrame, ratings: DataFrame) -> DataFrame:
    """How far three predictions are from ``ratings`` (``customer_id, movie_id, rating_value``)
    that the model has not seen: ``model, ratings, rmse`` for the global mean, with the movie's
    bias, and with the customer's too. ``biases`` is a stored :func:`rating_bias_baseline`."""
    mu = biases.filter(F.col("entity") == "global").select("bias").scalar()

    def of(entity: str, key: str) -> DataFrame:
        return biases.filter(F.col("entity") == entity).select(
            F.col("id").alias(key), F.col("bias").alias(f"b_{entity}"))

    known = (ratings.join(of("movie", "movie_id"), "movie_id", "left")
             .join(of("customer", "customer_id"), "customer_id", "left")
             .fillna(0.0, ["b_movie", "b_customer"]).withColumn("mu", mu))
    predictions = {"global": F.col("mu"), "movie": F.col("mu") + F.col("b_movie"),
                   "movie_customer": F.col("mu") + F.col("b_movie") + F.col("b_customer")}
    errors = [F.avg(F.pow(F.col("rating_value") - F.least(F.lit(5.0), F.greatest(F.lit(1.0), p)), 2))
              .alias(name) for name, p in predictions.items()]
    scores = known.agg(F.count(F.lit(1)).alias("ratings"), *errors)
    rows = F.array(*(F.struct(F.lit(n).alias("model"), F.sqrt(n).alias("rmse")) for n in predictions))
    return (scores.select("ratings", F.explode(rows).alias("_s"))
            .select("_s.model", "ratings", "_s.rmse"))

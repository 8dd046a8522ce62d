"""Further reports over the loaded star: calendar trends, per-movie and per-customer
profiles, medians, rollups and catalogue checks.

As in :mod:`starmart.plans.reports`, aggregations run partial before their shuffle and
dimensions join after aggregation. Windows only ever run over bounded inputs: the
five star values of one movie, the ten best movies of a year, or one row per
calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import mean_from_sum, mean_rating, percent, round_ratio
from starmart.plans.reports import _fact_with_dates
from starmart.plans.star import Star

STARS = (1, 2, 3, 4, 5)


def release_year_profile(star: Star) -> DataFrame:
    """Ratings by the movies' release year (catalogued movies only, 1800 included)."""
    per_movie = (star.fact_rating.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating_value").alias("s")))
    joined = per_movie.join(star.dim_pelicula.select("movie_id", "year_of_release"), "movie_id")
    agg = joined.groupBy("year_of_release").agg(F.count(F.lit(1)).alias("movies"),
                                                F.sum("n").alias("total_ratings"),
                                                F.sum("s").alias("s"))
    return agg.select("year_of_release", "movies", "total_ratings",
                      _mean(F.col("s"), F.col("total_ratings")).alias("avg_rating"))


def _mean(total, n):
    """Mean to 4 places, half up, from an integer sum and a positive count."""
    return mean_from_sum(total, n)


def rating_distribution_by_year(star: Star) -> DataFrame:
    """Share of each star value within each calendar year of rating."""
    counts = (_fact_with_dates(star).groupBy("year", "rating_value")
              .agg(F.count(F.lit(1)).alias("cantidad")))
    # At most five rows per year: the window per year is tiny.
    year_total = F.sum("cantidad").over(Window.partitionBy("year"))
    return counts.select("year", F.col("rating_value").cast("tinyint").alias("rating_value"),
                         "cantidad", percent(F.col("cantidad"), year_total).alias("porcentaje"))


def top_movies_per_year(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` best-rated catalogued movies of each calendar year of rating."""
    per = (_fact_with_dates(star).groupBy("year", "movie_id")
           .agg(F.count(F.lit(1)).alias("total_ratings"), mean_rating().alias("avg_rating")))
    per = per.join(star.dim_pelicula.select("movie_id", "title"), "movie_id")
    order = Window.partitionBy("year").orderBy(F.col("avg_rating").desc(),
                                               F.col("total_ratings").desc(),
                                               F.col("movie_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(order))
    return (ranked.filter(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "movie_id", "title", "total_ratings",
                    "avg_rating"))


def movie_star_histogram(star: Star) -> DataFrame:
    """Per movie, the count of ratings at each star value, one column per star."""
    cols = [F.count_if(F.col("rating_value") == s).alias(f"stars_{s}") for s in STARS]
    return star.fact_rating.groupBy("movie_id").agg(*cols)


def _star_counts(fact: DataFrame, key: str = "movie_id") -> DataFrame:
    return fact.groupBy(key, "rating_value").agg(F.count(F.lit(1)).alias("_c"))


def movie_median_rating(star: Star) -> DataFrame:
    """Exact lower median star of every rated movie: the value at position ceil(n/2).

    Stars take five values, so the median comes from the per-movie star histogram (at
    most five rows per movie) and its running count; no movie's rows are ever gathered
    in one place, however many it has.
    """
    counts = _star_counts(star.fact_rating)
    w = Window.partitionBy("movie_id").orderBy("rating_value")
    ranked = (counts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy("movie_id"))))
    half = F.ceil(F.col("_n") / 2)
    return (ranked.filter(F.col("_cum") >= half)
            .groupBy("movie_id")
            .agg(F.first("_n").alias("total_ratings"),
                 F.min("rating_value").cast("tinyint").alias("median_rating")))


def date_coverage_gaps(star: Star) -> DataFrame:
    """Calendar days between the first and last date of the date dimension without a row.

    The span is one row per calendar day, bounded by the calendar, not by the data.
    """
    bounds = star.dim_fecha.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    present = star.dim_fecha.select(F.col("full_date").alias("missing_date"))
    return days.join(present, "missing_date", "left_anti")


def movie_rating_span(star: Star) -> DataFrame:
    """First and last rating date of every rated movie and its number of rating days."""
    f = star.fact_rating.select("movie_id", "date_key")
    per = f.groupBy("movie_id").agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"),
                                    F.count_distinct("date_key").alias("active_days"))
    dates = star.dim_fecha.select("date_key", "full_date")
    return (per.join(dates.withColumnRenamed("date_key", "lo")
                     .withColumnRenamed("full_date", "first_date"), "lo", "left")
            .join(dates.withColumnRenamed("date_key", "hi")
                  .withColumnRenamed("full_date", "last_date"), "hi", "left")
            .select("movie_id", "first_date", "last_date", "active_days"))


def yearly_growth(star: Star) -> DataFrame:
    """Year-over-year change in the number of ratings (one row per year present)."""
    per_year = _fact_with_dates(star).groupBy("year").agg(F.count(F.lit(1)).alias("total_ratings"))
    prev = per_year.select((F.col("year") + 1).cast("smallint").alias("year"),
                           F.col("total_ratings").alias("prev_total"))
    joined = per_year.join(prev, "year", "left")
    diff = F.col("total_ratings") - F.col("prev_total")
    # Half up means away from zero for a fall in ratings, as for a rise.
    size = round_ratio(F.abs(diff) * 100, F.col("prev_total"), 2, "decimal(9,2)")
    growth = F.when(F.col("prev_total").isNotNull(), F.when(diff < 0, -size).otherwise(size))
    return joined.select("year", "total_ratings", "prev_total",
                         growth.cast("decimal(9,2)").alias("growth_pct"))


def cumulative_daily_ratings(star: Star) -> DataFrame:
    """Daily rating counts with a running total over the dates.

    The running total runs over one row per rated calendar day, a table bounded by the
    calendar, so a single ordered window over it is cheap.
    """
    daily = (star.fact_rating.groupBy("date_key").agg(F.count(F.lit(1)).alias("daily_ratings"))
             .join(star.dim_fecha.select("date_key", "full_date"), "date_key"))
    w = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("full_date", "daily_ratings",
                        F.sum("daily_ratings").over(w).alias("cumulative_ratings"))


def customer_activity(star: Star) -> DataFrame:
    """Activity profile of every customer in the user dimension, zeros for the idle."""
    per = (star.fact_rating.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("rating_value").alias("s"),
                F.count_distinct("movie_id").alias("distinct_movies"),
                F.min("date_key").alias("lo"), F.max("date_key").alias("hi")))
    dates = star.dim_fecha.select("date_key", "full_date")
    out = (star.dim_usuario.join(per, "customer_id", "left")
           .join(dates.withColumnRenamed("date_key", "lo").withColumnRenamed("full_date", "first_date"),
                 "lo", "left")
           .join(dates.withColumnRenamed("date_key", "hi").withColumnRenamed("full_date", "last_date"),
                 "hi", "left"))
    return out.select("customer_id",
                      F.coalesce(F.col("n"), F.lit(0)).alias("total_ratings"),
                      F.when(F.col("n") > 0, _mean(F.col("s"), F.col("n"))).alias("avg_rating"),
                      F.coalesce(F.col("distinct_movies"), F.lit(0)).alias("distinct_movies"),
                      "first_date", "last_date")


def monthly_trend(star: Star) -> DataFrame:
    """Ratings per calendar month: count, mean, active users and rated movies."""
    return (_fact_with_dates(star).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("total_ratings"), mean_rating().alias("avg_rating"),
                 F.count_distinct("customer_id").alias("active_users"),
                 F.count_distinct("movie_id").alias("rated_movies")))


def calendar_rollup(star: Star) -> DataFrame:
    """Counts and means along year > quarter > month, with subtotals and a grand total."""
    months = (_fact_with_dates(star).groupBy("year", "quarter", "month")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating_value").cast("long")).alias("s")))
    agg = (months.rollup("year", "quarter", "month")
           .agg(F.sum("n").alias("total_ratings"), _mean(F.sum("s"), F.sum("n")).alias("avg_rating"),
                F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
             .when(F.col("_g") == 3, "year").otherwise("all"))
    return agg.select(level.alias("level"), "year", "quarter", "month", "total_ratings",
                      "avg_rating")


def weekly_activity(star: Star) -> DataFrame:
    """Ratings and active users per (calendar year, ISO week) as stored."""
    return (_fact_with_dates(star).groupBy("year", "week_of_year")
            .agg(F.count(F.lit(1)).alias("total_ratings"),
                 F.count_distinct("customer_id").alias("active_users")))


def unrated_movies(star: Star) -> DataFrame:
    """Catalogue movies that no loaded rating refers to."""
    rated = star.fact_rating.select("movie_id").distinct()
    return star.dim_pelicula.join(rated, "movie_id", "left_anti")


# Accented lower-case Latin-1 letters and their base letters.
_ACCENTED, _BASE = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"


def fold_title(title: Column) -> Column:
    """Case- and accent-insensitive comparison key of a Latin-1 title."""
    return F.replace(F.translate(F.lower(title), _ACCENTED, _BASE), F.lit("ß"), F.lit("ss"))


def duplicate_titles(star: Star) -> DataFrame:
    """Titles the catalogue gives to more than one movie, compared case- and
    accent-insensitively; one row per group with all its movie ids ascending.

    Groups hold movies of one catalogue, which is bounded in size.
    """
    keyed = star.dim_pelicula.select("movie_id", "title", fold_title(F.col("title")).alias("_k"))
    groups = (keyed.groupBy("_k")
              .agg(F.min_by("title", "movie_id").alias("title"),
                   F.count(F.lit(1)).alias("movies"),
                   F.sort_array(F.collect_list("movie_id")).alias("movie_ids")))
    return groups.filter(F.col("movies") >= 2).select("title", "movies", "movie_ids")


def movie_rating_trend(star: Star) -> DataFrame:
    """Ratings and mean star of every rated movie in each calendar year of rating."""
    return (_fact_with_dates(star).groupBy("movie_id", "year")
            .agg(F.count(F.lit(1)).alias("total_ratings"), mean_rating().alias("avg_rating")))


def customer_retention(star: Star, months_later: tuple[int, ...] = (3, 6, 12)) -> DataFrame:
    """Per month of first rating: its customers, and how many of them rate again exactly so
    many calendar months later (``active_<months>``).

    The fact is reduced to the months in which a customer rated, and these to one row per
    customer, before cohorts are counted.
    """
    def months(key: Column) -> Column:
        return (F.floor(key / 10000) * 12 + F.floor(key / 100) % 100 - 1).cast("int")

    rated = star.fact_rating.select("customer_id", months(F.col("date_key")).alias("m"))
    per_customer = (rated.groupBy("customer_id").agg(F.min("m").alias("first"),
                                                     F.collect_set("m").alias("active")))
    later = [F.count_if(F.array_contains("active", F.col("first") + n)).alias(f"active_{n}")
             for n in months_later]
    return (per_customer.groupBy("first").agg(F.count(F.lit(1)).alias("customers"), *later)
            .select(F.floor(F.col("first") / 12).cast("smallint").alias("year"),
                    (F.col("first") % 12 + 1).cast("tinyint").alias("month"), "customers",
                    *(f"active_{n}" for n in months_later)))


def title_year_outliers(star: Star) -> DataFrame:
    """Catalogued movies whose first rating lies in a year before their release year."""
    first = star.fact_rating.groupBy("movie_id").agg(F.min("date_key").alias("date_key"))
    return (star.dim_pelicula.join(first, "movie_id")
            .filter(F.floor(F.col("date_key") / 10000) < F.col("year_of_release"))
            .join(star.dim_fecha.select("date_key", "full_date"), "date_key")
            .select("movie_id", "title", "year_of_release", F.col("full_date").alias("first_date")))

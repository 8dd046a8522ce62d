"""Reports over the loaded star.

Each report is one declarative plan: aggregations run partial (map-side) before their
shuffle, the small dimensions join after aggregation, and top-k reports plan as a
bounded ``TakeOrderedAndProject``. Means are rounded half up to 4 places and shares to
2 places, as decimals. Ties in top-k reports break on the id, ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import mean_rating, percent
from starmart.plans.star import Star

# Labels of the load-check report, exact text with accents.
TABLE_LABELS = (
    ("dim_pelicula", "Dimensión Película"),
    ("dim_usuario", "Dimensión Usuario"),
    ("dim_fecha", "Dimensión Fecha"),
    ("fact_rating", "Tabla Hechos Rating"),
)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional UNION ALL; the first input names the columns."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out


def table_counts(star: Star) -> DataFrame:
    """``tabla, registros``: the row count of each star table under its load-check label."""
    tables = star.tables()
    return union_all(*[tables[name].agg(F.count(F.lit(1)).alias("registros"))
                       .select(F.lit(label).alias("tabla"), "registros")
                       for name, label in TABLE_LABELS])


def movie_rating_stats(star: Star) -> DataFrame:
    """Count and mean rating of every rated movie, with its title and year when the
    catalogue has it (null otherwise)."""
    agg = (star.fact_rating.groupBy("movie_id")
           .agg(F.count(F.lit(1)).alias("total_ratings"), mean_rating().alias("avg_rating")))
    return (agg.join(star.dim_pelicula, "movie_id", "left")
            .select("movie_id", "title", "year_of_release", "total_ratings", "avg_rating"))


def _ranked_movies(star: Star, min_votes: int = 1) -> DataFrame:
    agg = (star.fact_rating.groupBy("movie_id")
           .agg(F.count(F.lit(1)).alias("total_ratings"), mean_rating().alias("avg_rating")))
    if min_votes > 1:
        agg = agg.filter(F.col("total_ratings") >= min_votes)
    # Aggregate first, then join the catalogue: uncatalogued movies drop out before the limit.
    return agg.join(star.dim_pelicula, "movie_id", "inner")


def _movie_order() -> list:
    return [F.col("avg_rating").desc(), F.col("total_ratings").desc(), F.col("movie_id").asc()]


def top_movies(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` catalogued movies with the best rounded mean, more ratings and then the
    lower id breaking ties; no minimum number of votes."""
    return (_ranked_movies(star).orderBy(*_movie_order()).limit(k)
            .select("title", "year_of_release", "total_ratings", "avg_rating"))


def top_movies_min_votes(star: Star, min_votes: int = 100, k: int = 10) -> DataFrame:
    """As :func:`top_movies` among movies with at least ``min_votes`` ratings, ranked."""
    top = _ranked_movies(star, min_votes).orderBy(*_movie_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*_movie_order()))  # at most k rows
    return top.select(rank.cast("int").alias("rank"), "movie_id", "title", "total_ratings",
                      "avg_rating")


def rating_distribution(star: Star) -> DataFrame:
    """``rating_value, cantidad, porcentaje`` per star value present, ascending."""
    counts = star.fact_rating.groupBy("rating_value").agg(F.count(F.lit(1)).alias("cantidad"))
    # The grand total comes from the grouped rows (one per star value), so the fact is
    # scanned once; a window over at most a handful of rows is free.
    total = F.sum("cantidad").over(Window.partitionBy())
    return (counts.select(F.col("rating_value").cast("tinyint").alias("rating_value"), "cantidad",
                          percent(F.col("cantidad"), total).alias("porcentaje"))
            .orderBy("rating_value"))


def _fact_with_dates(star: Star) -> DataFrame:
    # The date dimension has one row per calendar day observed, so its size is bounded
    # by the calendar; the planner broadcasts it by measured size.
    return star.fact_rating.join(star.dim_fecha, "date_key", "inner")


def yearly_trend(star: Star) -> DataFrame:
    """Per calendar year of the rating: count, mean, distinct users, distinct movies."""
    return (_fact_with_dates(star).groupBy("year")
            .agg(F.count(F.lit(1)).alias("total_ratings"), mean_rating().alias("avg_rating"),
                 F.count_distinct("customer_id").alias("usuarios_activos"),
                 F.count_distinct("movie_id").alias("peliculas_calificadas"))
            .orderBy("year"))


def top_users(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most ratings (lower id first on ties), with their
    mean rating, which is not a sort key."""
    return (star.fact_rating.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_calificaciones"),
                 mean_rating().alias("rating_promedio"))
            .orderBy(F.col("total_calificaciones").desc(), F.col("customer_id").asc())
            .limit(k))

"""Warehouse constraints as DataFrame operators, with every rejected row accounted for.

Parquet tables carry no primary key, CHECK or NOT NULL enforcement, so the load applies
them itself, set-wise, in this order: column rules, the star range, then the primary
key. A row rejected by an earlier rule never claims a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.titles import title_rule

OUTCOME_LOADED = "loaded"
OUTCOME_NULL = "rejected_null"
OUTCOME_RANGE = "rejected_range"
OUTCOME_DUPLICATE = "rejected_duplicate_key"

FACT_KEY = ("customer_id", "movie_id", "date_key")

# Stars the fact table accepts.
MIN_STAR, MAX_STAR = 1, 5


def in_star_range(rating: Column) -> Column:
    """The fact table's CHECK: rating_value BETWEEN 1 AND 5 (null never passes)."""
    return F.coalesce(rating.between(MIN_STAR, MAX_STAR), F.lit(False))


def customer_and_movie() -> Column:
    """The first two columns of a fact key as one number, in the same order. Sorted by this number
    first, rows seldom need a comparison column by column, which takes most of a sort's time."""
    customer, movie = (F.col(name).cast("long") for name in FACT_KEY[:2])
    return F.shiftleft(customer, 32).bitwiseXOR(movie)


def judge_first_wins(df: DataFrame, keys: tuple[str, ...] | list[str], order: str,
                     eligible: Column, ineligible_outcome: str,
                     kept: dict[str, str] | None = None, near: Column | None = None) -> DataFrame:
    """Add ``outcome``: ``ineligible_outcome`` for rows failing ``eligible``; among the
    rest, 'loaded' for the lowest ``order`` per key and 'rejected_duplicate_key' for
    later rows. Also adds ``kept_order``, the ``order`` of the row that kept the key, and
    for each new name in ``kept`` that row's value of the column it stands for.

    One shuffle on the key; eligible and ineligible rows form separate groups, so a
    rejected row can never claim a key. ``order`` must be unique. ``near`` is a number that
    follows from the key and tells most keys apart: rows are sorted by it first.
    """
    ok = eligible.alias("_ok")
    # ``order`` is unique, so the first row of a key is the one holding its minimum:
    # one unordered window per key group, no running frame.
    group = Window.partitionBy(*([] if near is None else ["_near"]), *keys, "_ok")
    firsts = {"kept_order": F.min(F.col(order)).over(group),
              **{name: F.min_by(column, order).over(group) for name, column in (kept or {}).items()}}
    rows = df.withColumn("_ok", ok)
    if near is not None:
        rows = rows.repartition(*keys).withColumn("_near", near)
    judged = rows.withColumns({name: F.when(F.col("_ok"), first) for name, first in firsts.items()})
    outcome = (F.when(~F.col("_ok"), F.lit(ineligible_outcome))
               .when(F.col(order) == F.col("kept_order"), F.lit(OUTCOME_LOADED))
               .otherwise(F.lit(OUTCOME_DUPLICATE)))
    return judged.withColumn("outcome", outcome).drop("_ok", "_near")


def judge_facts(fact_extract: DataFrame, kept_rating: bool = False) -> DataFrame:
    """Judge fact-extract rows: range rule first, then first-wins on the fact key.

    Adds ``outcome`` and ``kept_seq`` (the seq that kept the key, for in-range rows), and on
    request ``kept_rating``, the star of that row.
    """
    judged = judge_first_wins(fact_extract, FACT_KEY, "seq",
                              in_star_range(F.col("rating_value")), OUTCOME_RANGE,
                              {"kept_rating": "rating_value"} if kept_rating else {}, customer_and_movie())
    return judged.withColumnRenamed("kept_order", "kept_seq")


def first_wins_facts(fact_extract: DataFrame) -> DataFrame:
    """The loaded fact rows only: in-range rows, lowest ``seq`` per key.

    A hash aggregation (map-side partial, no sort) instead of a window; equals the
    'loaded' rows of :func:`judge_facts`.
    """
    kept = (fact_extract.filter(in_star_range(F.col("rating_value")))
            .groupBy(*FACT_KEY)
            .agg(F.min_by("rating_value", "seq").alias("rating_value")))
    return kept.select(*FACT_KEY, F.col("rating_value").cast("tinyint").alias("rating_value"))


def loaded_facts(judged: DataFrame) -> DataFrame:
    """Star fact rows from judged rows: typed, one per key."""
    return (judged.filter(F.col("outcome") == OUTCOME_LOADED)
            .select(*FACT_KEY, F.col("rating_value").cast("tinyint").alias("rating_value")))


def judge_movies(movie_extract: DataFrame) -> DataFrame:
    """Judge movie-extract rows: NOT NULL on id and title, then first row per id in
    catalogue order (``line_no``). Adds ``outcome``; titles are cut to 255 characters.
    """
    title, _ = title_rule(F.col("title"))
    rows = movie_extract.withColumn("title", title)
    not_null = F.col("movie_id").isNotNull() & F.col("title").isNotNull()
    judged = judge_first_wins(rows, ("movie_id",), "line_no", not_null, OUTCOME_NULL)
    return judged.drop("kept_order")


def loaded_movies(judged: DataFrame) -> DataFrame:
    """Star movie rows from judged rows."""
    return (judged.filter(F.col("outcome") == OUTCOME_LOADED)
            .select(F.col("movie_id").cast("int"), "title",
                    F.col("year_of_release").cast("smallint")))


def first_wins_movies(movie_extract: DataFrame) -> DataFrame:
    """The loaded movie rows only (lowest line per id, title cut to 255 characters)."""
    title, _ = title_rule(F.col("title"))
    kept = (movie_extract.filter(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
            .groupBy("movie_id")
            .agg(F.min_by(F.struct(title.alias("title"), F.col("year_of_release")),
                          "line_no").alias("_m")))
    return kept.select(F.col("movie_id").cast("int"), F.col("_m.title").alias("title"),
                       F.col("_m.year_of_release").cast("smallint").alias("year_of_release"))


def outcome_counts(table: str, judged: DataFrame) -> DataFrame:
    """``table_name, outcome, rows`` for the outcomes present (zero counts omitted)."""
    return (judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "outcome", "rows"))


def audit_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """``fk, orphan_rows, orphan_values`` per fact foreign key, zeros included.

    ``dims`` maps each key column to the dimension holding it. Each check is a left
    anti join of the fact on that key, counted without collecting.
    """
    parts = []
    for key, dim in dims.items():
        orphans = fact.select(key).join(dim.select(key).distinct(), key, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                                 F.count_distinct(key).alias("orphan_values"))
                     .select(F.lit(key).alias("fk"), "orphan_rows", "orphan_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


OUTCOME_NO_MOVIE = "no_movie"
OUTCOME_INVALID_DATE = "invalid_date"


def diagnose_staging(staging: DataFrame) -> DataFrame:
    """One outcome per staging row, tested in order: 'no_movie', 'invalid_date',
    'rejected_range', 'rejected_duplicate_key' (a lower seq of the same key passed the
    earlier tests), else 'loaded'. Adds ``date_key`` and ``outcome``."""
    from starmart.functions.dates import date_key, parse_date_strict
    from starmart.operators.lines import computed_once
    dated = staging.withColumn("_date", computed_once(parse_date_strict(F.col("date"))))
    rows = dated.withColumn("date_key", date_key(F.col("_date"))).drop("_date")
    early = (F.when(F.col("movie_id").isNull(), F.lit(OUTCOME_NO_MOVIE))
             .when(F.col("date_key").isNull(), F.lit(OUTCOME_INVALID_DATE))
             .when(~in_star_range(F.col("rating")), F.lit(OUTCOME_RANGE)))
    rows = rows.withColumn("_early", early)
    judged = judge_first_wins(rows, FACT_KEY, "seq", F.col("_early").isNull(), "_early",
                              near=customer_and_movie())
    return (judged.withColumn("outcome", F.when(F.col("outcome") == "_early", F.col("_early"))
                              .otherwise(F.col("outcome")))
            .drop("_early", "kept_order"))


def rejected_sample(judged: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` rejected or dropped rows for inspection, lowest seq first."""
    return judged.filter(F.col("outcome") != OUTCOME_LOADED).orderBy("seq").limit(n)

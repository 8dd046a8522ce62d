"""Star-schema extracts built from staging: user, date and fact; plus the Star holder.

The three passes read one staging relation. Each is a narrow projection followed by
at most one aggregation, so staging is scanned, never re-parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import DATE_PATTERN, date_attributes, date_key, parse_date_strict
from starmart.operators.lines import computed_once
from starmart.operators.positioning import exclusive_prefix_sum


@dataclass(frozen=True)
class Star:
    """The four star tables."""

    dim_pelicula: DataFrame
    dim_usuario: DataFrame
    dim_fecha: DataFrame
    fact_rating: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_pelicula": self.dim_pelicula, "dim_usuario": self.dim_usuario,
                "dim_fecha": self.dim_fecha, "fact_rating": self.fact_rating}


def build_user_dim(staging: DataFrame) -> DataFrame:
    """Distinct customers of all staging rows, whatever later happens to their ratings."""
    return staging.select(F.col("customer_id").cast("int").alias("customer_id")).distinct()


def valid_rating_dates(staging: DataFrame, date_format: str = DATE_PATTERN) -> DataFrame:
    """One row per distinct staging date text with its strict parse (null if invalid)."""
    texts = staging.select(F.col("date").alias("date_text")).distinct()
    return texts.select("date_text", parse_date_strict(F.col("date_text"), date_format).alias("full_date"))


def build_date_dim(staging: DataFrame, date_format: str = DATE_PATTERN) -> DataFrame:
    """One row per distinct valid date observed in staging, with calendar attributes.

    Dates are parsed per row and deduplicated as dates (4-byte keys, map-side partial
    aggregation); attributes are computed once per distinct date.
    """
    dates = (staging.select(computed_once(parse_date_strict(F.col("date"), date_format)).alias("d"))
             .filter(F.col("d").isNotNull()).distinct())
    return dates.select(*date_attributes(F.col("d")))


def build_fact_extract(staging: DataFrame, date_format: str = DATE_PATTERN) -> DataFrame:
    """Staging rows with a movie and a valid date, keyed to the date dimension.

    The date key of a valid date is its YYYYMMDD number, which is exactly the key the
    date dimension built from the same rows gives it, so no join is needed. Repeated
    keys, stars outside 1..5 and uncatalogued movies stay; the load judges them.
    """
    d = F.col("_date")
    return (staging.filter(F.col("movie_id").isNotNull())
            .withColumn("_date", computed_once(parse_date_strict(F.col("date"), date_format)))
            .filter(d.isNotNull())
            .select("seq", F.col("customer_id").cast("int").alias("customer_id"),
                    F.col("movie_id").cast("int").alias("movie_id"),
                    date_key(d).alias("date_key"),
                    F.col("rating").cast("int").alias("rating_value")))


def date_key_lookup(staging: DataFrame, dim_fecha: DataFrame) -> DataFrame:
    """``seq, date_key`` for every staging row: a left lookup of its strict date in the
    date dimension; invalid and empty dates give null.

    The date dimension holds at most one row per calendar day, so it is broadcast.
    """
    keyed = staging.select("seq", parse_date_strict(F.col("date")).alias("full_date"))
    return (keyed.join(F.broadcast(dim_fecha.select("full_date", "date_key")), "full_date", "left")
            .select("seq", "date_key"))


def cap_fact_rows(fact_extract: DataFrame, max_rows: int,
                  bucket_rows: int = 1 << 20) -> DataFrame:
    """The first ``max_rows`` fact-extract rows in staging (``seq``) order.

    ``seq`` is unique but has gaps (dropped staging rows). Rows are counted per range
    of ``bucket_rows`` seq values; a prefix over those counts finds which ranges are
    wholly kept, and only the one range that straddles the cut is ranked row by row.
    """
    bucket = F.floor(F.col("seq") / F.lit(bucket_rows))
    rows = fact_extract.withColumn("_b", bucket)
    counts = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    counts = exclusive_prefix_sum(counts, ["_b"], "_n", "_before")
    counts = counts.filter(F.col("_before") < F.lit(max_rows))
    judged = rows.join(counts.select("_b", "_before", "_n"), "_b")
    whole = judged.filter(F.col("_before") + F.col("_n") <= F.lit(max_rows))
    edge = judged.filter(F.col("_before") + F.col("_n") > F.lit(max_rows))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("seq"))
    edge = edge.withColumn("_r", rank).filter(F.col("_before") + F.col("_r") <= F.lit(max_rows))
    cols = fact_extract.columns
    return whole.select(*cols).unionByName(edge.select(*cols))

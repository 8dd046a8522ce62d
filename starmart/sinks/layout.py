"""Data layouts that let range filters skip data, in place of secondary indexes.

Parquet keeps min/max statistics per row group and Spark prunes partition folders, so
clustering replaces the warehouse's B-tree indexes:

* fact: folders by rating year, and in them files that each hold a small range of movies, of dates
  and of stars at once, so a filter on any one of the three skips most files;
* movie dimension: sorted by release year;
* date dimension: sorted by year, month, quarter and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FACT_PARTITION = "rating_year"


# Bits taken from each column's place in its order: 8 ranges of each, 512 cells in all.
CELL_BITS = 3
# What one file holds at least, unless the fact is smaller still.
ROWS_PER_FILE = 4_000_000


def _ranges(fact: DataFrame, columns: tuple[str, ...], bits: int) -> dict[str, list]:
    """Cut points that deal the rows of each column into ``2 ** bits`` ranges of about equal size."""
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    found = fact.agg(*(F.percentile_approx(c, shares, 1000).alias(c) for c in columns)).first()
    return {c: found[c] or [] for c in columns}


def _interleaved(ranges: dict[str, list], bits: int) -> Column:
    """One number from all columns' ranges: the highest bit of each, then the next of each, and so on.
    Rows that are near in this order are near in every column."""
    places = {c: sum((F.when(F.col(c) > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
              for c, cuts in ranges.items()}
    cell = F.lit(0)
    for bit in reversed(range(bits)):
        for place in places.values():
            cell = cell * 2 + F.shiftright(place, bit).bitwiseAND(1)
    return cell


def write_fact(fact: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write the fact in folders by rating year, clustered by star, movie and date together.

    Every file holds the same few cells of that order in each year. A larger fact gets more files,
    and within a cell they split by movie. Rows with a null in one of the columns count as lowest.
    """
    bits, columns = CELL_BITS, ("rating_value", "movie_id", "date_key")
    files = max(1, -(-fact.count() // rows_per_file))
    cell, year = "_cell", F.floor(F.col("date_key") / 10000).cast("int")
    (fact.withColumns({FACT_PARTITION: year, cell: _interleaved(_ranges(fact, columns, bits), bits)})
     .repartitionByRange(files, cell, "movie_id", "date_key")
     .sortWithinPartitions(FACT_PARTITION, cell, "movie_id", "date_key").drop(cell)
     .write.mode("errorifexists").partitionBy(FACT_PARTITION).parquet(path))


def write_sorted(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write a small dimension range-partitioned and sorted on ``keys``."""
    df.orderBy(*keys).write.mode("errorifexists").parquet(path)


LAYOUT = {
    "fact_rating": write_fact,
    "dim_pelicula": lambda df, path: write_sorted(df, path, ["year_of_release", "movie_id"]),
    "dim_fecha": lambda df, path: write_sorted(df, path, ["year", "month", "quarter", "day"]),
}


def read_fact_range(spark: SparkSession, path: str, lo_key: int, hi_key: int) -> DataFrame:
    """Fact rows with ``lo_key <= date_key <= hi_key`` from a laid-out fact table.

    The year bounds prune partition folders; the date bounds reach the Parquet reader
    as pushed filters and skip row groups.
    """
    fact = spark.read.parquet(path)
    return (fact.filter(F.col(FACT_PARTITION).between(lo_key // 10000, hi_key // 10000))
            .filter(F.col("date_key").between(lo_key, hi_key))
            .select("customer_id", "movie_id", "date_key", "rating_value"))

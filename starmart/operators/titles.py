"""Title catalogue operators: Latin-1 decoding, bounded field split, release years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import decode_latin1, is_digits, split_bounded, strip_ws, to_int
from starmart.schemas import TITLE_MAX_CHARS

# Release year given to catalogue lines whose year is not plain digits.
DEFAULT_RELEASE_YEAR = 1800


def decode_titles(title_lines: DataFrame) -> DataFrame:
    """``line_no, text``: each raw line decoded as ISO-8859-1, nothing trimmed."""
    return title_lines.select("line_no", decode_latin1(F.col("raw")).alias("text"))


def parse_title_records(decoded: DataFrame) -> DataFrame:
    """Split trimmed catalogue lines at their first two commas.

    Returns ``line_no, movie_id, year_text, title`` for lines with three parts; the title
    is trimmed and keeps inner commas, quotes and backslashes. Lines with fewer parts,
    blank ones included, give no row.
    """
    parts = split_bounded(strip_ws(F.col("text")), 3)
    return (decoded.select("line_no", parts.alias("_p"))
            .filter(F.size("_p") == 3)
            .select("line_no",
                    to_int(F.get("_p", 0)).alias("movie_id"),
                    F.get("_p", 1).alias("year_text"),
                    strip_ws(F.get("_p", 2)).alias("title")))


def release_year(year_text: Column, default: int = DEFAULT_RELEASE_YEAR) -> Column:
    """The year when the text is one or more ASCII digits and nothing else, else
    ``default``: 'NULL', empty text, ' 1999' and '1999.0' all give the default, and so do
    digits above 32767, which no year column can hold. Never null."""
    year = F.when(is_digits(year_text), year_text.try_cast("smallint"))
    return F.coalesce(year, F.lit(default)).cast("smallint")


def with_release_year(records: DataFrame, default: int = DEFAULT_RELEASE_YEAR) -> DataFrame:
    """Add ``year_of_release`` to parsed title records."""
    return records.withColumn("year_of_release", release_year(F.col("year_text"), default))


def title_rule(title: Column, max_chars: int = TITLE_MAX_CHARS) -> tuple[Column, Column]:
    """``(title cut to max_chars code points, whether it was longer)``; empty stays empty."""
    return F.substring(title, 1, max_chars), F.char_length(title) > max_chars


def movie_extract(title_lines: DataFrame, default_year: int = DEFAULT_RELEASE_YEAR) -> DataFrame:
    """The movie dimension extract: ``line_no, movie_id, title, year_of_release``.

    One row per catalogue line with three parts; repeated ids all stay. ``line_no``
    keeps the catalogue order for export and for the load's first-wins rule.
    """
    records = with_release_year(parse_title_records(decode_titles(title_lines)), default_year)
    return records.select("line_no", "movie_id", "title", "year_of_release")


def title_history(movie_extract: DataFrame) -> DataFrame:
    """Every title and release year the catalogue has given a movie: ``movie_id, version,
    title, year_of_release, from_line, is_current``.

    A record opens a version when it differs from the movie's record before it, so a title
    that returns opens a new one. Records without a movie id have no history. A window holds
    the records of one movie.
    """
    by_line = Window.partitionBy("movie_id").orderBy("line_no")
    value = F.struct("title", "year_of_release")
    opened = (movie_extract.filter(F.col("movie_id").isNotNull())
              .withColumn("_new", ~value.eqNullSafe(F.lag(value).over(by_line)))
              .filter("_new"))
    return opened.select("movie_id", F.row_number().over(by_line).alias("version"), "title",
                         "year_of_release", F.col("line_no").alias("from_line"),
                         F.lead("line_no").over(by_line).isNull().alias("is_current"))

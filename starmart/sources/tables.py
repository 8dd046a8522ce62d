"""Readers for the raw rating tables: the file manifest, positioned lines, title bytes.

The rating files arrive as a manifest (``rating_files``) plus one row per text line
(``rating_lines``); the title catalogue arrives as raw Latin-1 line bytes
(``title_lines``). Column projection and the manifest filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas


@dataclass(frozen=True)
class RawTables:
    """The three raw inputs of the warehouse, as DataFrames."""

    rating_files: DataFrame
    rating_lines: DataFrame
    title_lines: DataFrame


def read_raw_tables(spark: SparkSession, root: str) -> RawTables:
    """Read ``rating_files``, ``rating_lines`` and ``title_lines`` Parquet tables under
    ``root`` with their declared schemas."""
    def load(name: str, schema) -> DataFrame:
        df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    return RawTables(
        rating_files=load("rating_files", schemas.RATING_FILES),
        rating_lines=load("rating_lines", schemas.RATING_LINES),
        title_lines=load("title_lines", schemas.TITLE_LINES),
    )


def manifest(rating_files: DataFrame) -> DataFrame:
    """The file manifest with re-delivered entries removed: one row per ``file_idx``.

    Re-delivered entries are exact copies, so any row of a ``file_idx`` is the row.
    """
    return (rating_files.groupBy("file_idx")
            .agg(F.min("file_name").alias("file_name"), F.min("kind").alias("kind"),
                 F.min("arrived_at").alias("arrived_at")))


def files_of_kind(rating_files: DataFrame, kind: str | None) -> DataFrame:
    """Manifest rows of one kind ('bulk' or 'delta'), or all when ``kind`` is None."""
    m = manifest(rating_files if kind is None else rating_files.filter(F.col("kind") == kind))
    return m


def lines_of_files(rating_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines belonging to the listed files (a semi-join on ``file_idx``).

    The manifest is one row per file, so the planner may broadcast it when its
    measured size is small; otherwise it falls back to a shuffled semi-join.
    """
    return rating_lines.join(files.select("file_idx"), "file_idx", "left_semi")


def lines_of_stored_files(rating_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines belonging to the files of a stored table. The least and the greatest ``file_idx`` are
    looked up first: as constants they reach the scan, which skips what lies outside."""
    first, last = files.agg(F.min("file_idx"), F.max("file_idx")).first()
    return lines_of_files(rating_lines.filter(F.col("file_idx").between(first, last)), files)


def bulk_lines(tables: RawTables) -> DataFrame:
    """Lines of the bulk (historic) rating files."""
    return lines_of_files(tables.rating_lines, files_of_kind(tables.rating_files, "bulk"))


def delta_lines(tables: RawTables) -> DataFrame:
    """Lines of the delta (later delivery) rating files."""
    return lines_of_files(tables.rating_lines, files_of_kind(tables.rating_files, "delta"))


def all_lines(tables: RawTables) -> DataFrame:
    """Lines of every file listed in the manifest."""
    return lines_of_files(tables.rating_lines, files_of_kind(tables.rating_files, None))

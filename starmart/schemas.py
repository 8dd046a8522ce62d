"""Declared schemas of the raw inputs, the staging relation and the star tables.

Nothing is ever inferred: every reader and writer uses one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw inputs as stored.
RATING_FILES = T.StructType([
    T.StructField("file_idx", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("arrived_at", T.TimestampType(), True),
])

RATING_LINES = T.StructType([
    T.StructField("file_idx", T.LongType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

TITLE_LINES = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("raw", T.BinaryType(), False),
])

# Flat ratings after the extract; ``seq`` is the 1-based position among rating lines.
STAGING = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("movie_id", T.IntegerType(), True),
    T.StructField("customer_id", T.IntegerType(), True),
    T.StructField("rating", T.IntegerType(), True),
    T.StructField("date", T.StringType(), True),
])

DIM_PELICULA = T.StructType([
    T.StructField("movie_id", T.IntegerType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("year_of_release", T.ShortType(), True),
])

# Column order of the exported movie CSV differs from the table.
DIM_PELICULA_CSV = T.StructType([
    T.StructField("movie_id", T.IntegerType(), True),
    T.StructField("year_of_release", T.ShortType(), True),
    T.StructField("title", T.StringType(), True),
])

DIM_USUARIO = T.StructType([
    T.StructField("customer_id", T.IntegerType(), False),
])

DIM_FECHA = T.StructType([
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("full_date", T.DateType(), False),
    T.StructField("year", T.ShortType(), False),
    T.StructField("quarter", T.ByteType(), False),
    T.StructField("month", T.ByteType(), False),
    T.StructField("day", T.ByteType(), False),
    T.StructField("week_of_year", T.ByteType(), False),
])

# The fact extract keeps ``seq`` so that the load can keep the first row per key.
FACT_EXTRACT = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("customer_id", T.IntegerType(), True),
    T.StructField("movie_id", T.IntegerType(), True),
    T.StructField("date_key", T.IntegerType(), True),
    T.StructField("rating_value", T.IntegerType(), True),
])

FACT_RATING = T.StructType([
    T.StructField("customer_id", T.IntegerType(), False),
    T.StructField("movie_id", T.IntegerType(), False),
    T.StructField("date_key", T.IntegerType(), False),
    T.StructField("rating_value", T.ByteType(), False),
])

STAR_TABLES = ("dim_pelicula", "dim_usuario", "dim_fecha", "fact_rating")

STAR_SCHEMAS = {
    "dim_pelicula": DIM_PELICULA,
    "dim_usuario": DIM_USUARIO,
    "dim_fecha": DIM_FECHA,
    "fact_rating": FACT_RATING,
}

# Primary keys of the star tables.
STAR_KEYS = {
    "dim_pelicula": ("movie_id",),
    "dim_usuario": ("customer_id",),
    "dim_fecha": ("date_key",),
    "fact_rating": ("customer_id", "movie_id", "date_key"),
}

# Longest title the movie table stores.
TITLE_MAX_CHARS = 255

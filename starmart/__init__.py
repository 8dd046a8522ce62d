"""starmart: a Spark-native builder and query layer for a movie-rating star schema.

The package turns block-structured rating logs and a Latin-1 title catalogue into a
star schema (``dim_pelicula``, ``dim_usuario``, ``dim_fecha``, ``fact_rating``),
enforces the warehouse's key and range rules while accounting for every rejected row,
writes the result as CSV, Parquet or JDBC tables, and reports on it.

Layout:

* ``functions``  - column expressions (trimming, strict dates, rounding).
* ``sources``    - readers for the raw tables, text files and exported CSV folders.
* ``operators``  - DataFrame -> DataFrame steps (line parsing, positioning, rules).
* ``plans``      - the jobs: extract, dimensions, fact, load, reports, analytics.
* ``sinks``      - CSV, Parquet layout, snapshot publishing and JDBC export.
* ``streaming``  - Structured Streaming ingestion of rating files.
* ``jobs``       - one ``(spark, tables_dir)`` function per named query.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

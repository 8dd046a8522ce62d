"""The extract job, the warehouse load and the full-history star.

* :func:`build_star` - the star as lazy DataFrames straight from the raw tables; the
  reports read it, and Catalyst prunes whatever a report does not need.
* :func:`run_etl` - raw files to four CSV extract folders, reporting their sizes.
* :func:`load_warehouse` - typed CSV reads, the load rules, and a versioned publish.
* :func:`full_history_load` - the uncapped extract and load of every bulk file.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schemas
from starmart.functions.dates import DATE_PATTERN
from starmart.operators import constraints as C
from starmart.operators.positioning import DEFAULT_CHUNK_LINES
from starmart.operators.titles import movie_extract
from starmart.plans.extract import DEFAULT_MAX_ROWS, extract_ratings
from starmart.plans.star import (Star, build_date_dim, build_fact_extract, build_user_dim)
from starmart.sinks import csv as csv_sink
from starmart.sinks import fs, snapshot
from starmart.sources.tables import RawTables, bulk_lines

EXTRACT_NAMES = ("dim_pelicula", "dim_usuario", "dim_fecha", "fact_rating")

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Extracts:
    """The four extracts: the movie rows keep ``line_no``, the fact rows keep ``seq``."""

    movies: DataFrame
    users: DataFrame
    dates: DataFrame
    facts: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_pelicula": self.movies, "dim_usuario": self.users,
                "dim_fecha": self.dates, "fact_rating": self.facts}


def build_extracts(tables: RawTables, max_rows: int | None = DEFAULT_MAX_ROWS,
                   staging: DataFrame | None = None,
                   chunk_lines: int = DEFAULT_CHUNK_LINES,
                   date_format: str = DATE_PATTERN) -> Extracts:
    """The four extracts from one staging relation (computed when not given), whose dates are
    spelled as ``date_format`` says."""
    if staging is None:
        staging = extract_ratings(bulk_lines(tables), max_rows, chunk_lines)
    return Extracts(movies=movie_extract(tables.title_lines),
                    users=build_user_dim(staging),
                    dates=build_date_dim(staging, date_format),
                    facts=build_fact_extract(staging, date_format))


def star_from_extracts(ex: Extracts) -> Star:
    """Apply the load rules to extracts, keeping only the loaded rows (no rejects)."""
    return Star(dim_pelicula=C.first_wins_movies(ex.movies),
                dim_usuario=ex.users.select(F.col("customer_id").cast("int")),
                dim_fecha=ex.dates,
                fact_rating=C.first_wins_facts(ex.facts))


def build_star(tables: RawTables, max_rows: int | None = None,
               chunk_lines: int = DEFAULT_CHUNK_LINES) -> Star:
    """The loaded star as lazy DataFrames, by default uncapped (the full history)."""
    return star_from_extracts(build_extracts(tables, max_rows, chunk_lines=chunk_lines))


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back: cuts lineage, so later
    passes scan the compact result instead of recomputing it, and recomputation after
    a lost executor starts from shared storage."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------- extract


def write_extracts(ex: Extracts, out_dir: str) -> dict[str, str]:
    """Write the four extracts as CSV folders; returns their paths.

    The movie file has columns movie_id, year_of_release, title with every text field
    quoted; users ascend by id, dates by date, and facts are written in ``seq`` order
    (with ``seq`` as the first column) so a reload keeps the first row per key.
    """
    paths = {name: f"{out_dir}/{name}" for name in EXTRACT_NAMES}
    csv_sink.write_movie_csv(ex.movies, paths["dim_pelicula"])
    csv_sink.write_csv(ex.users, paths["dim_usuario"], ["customer_id"])
    csv_sink.write_csv(ex.dates, paths["dim_fecha"], ["full_date"])
    csv_sink.write_csv(ex.facts.select(*schemas.FACT_EXTRACT.fieldNames()),
                       paths["fact_rating"], ["seq"])
    return paths


def read_extracts(spark: SparkSession, out_dir: str) -> Extracts:
    """Read the four CSV folders with their declared schemas.

    The movie file honours double-quote enclosure with doubled quotes and no backslash
    escaping; a quoted empty title reads back as an empty string, and catalogue order
    is the file order.
    """
    movies = csv_sink.read_quoted_csv(spark, f"{out_dir}/dim_pelicula", schemas.DIM_PELICULA_CSV)
    movies = movies.select(F.col("_order").alias("line_no"), "movie_id",
                           F.coalesce(F.col("title"), F.lit("")).alias("title"),
                           "year_of_release")
    users = csv_sink.read_csv(spark, f"{out_dir}/dim_usuario", schemas.DIM_USUARIO)
    dates = csv_sink.read_csv(spark, f"{out_dir}/dim_fecha", schemas.DIM_FECHA,
                              dateFormat="yyyy-MM-dd")
    facts = csv_sink.read_csv(spark, f"{out_dir}/fact_rating", schemas.FACT_EXTRACT)
    return Extracts(movies=movies, users=users, dates=dates, facts=facts)


def extract_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``table, rows`` of the four written extracts, counted from the files."""
    ex = read_extracts(spark, out_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
             for name, df in ex.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_etl(spark: SparkSession, tables: RawTables, out_dir: str,
            max_rows: int | None = DEFAULT_MAX_ROWS,
            chunk_lines: int = DEFAULT_CHUNK_LINES, date_format: str = DATE_PATTERN) -> DataFrame:
    """The whole extract job: rating and title tables to four CSV extract folders.

    Staging is computed once and written to ``out_dir/_staging``; writing it checks
    every capped line, so a malformed line fails the run before any extract exists.
    The user, date and fact passes then scan the staged rows. Returns ``table, rows``.
    """
    staging = extract_ratings(bulk_lines(tables), max_rows, chunk_lines)
    staged = stage(spark, staging, f"{out_dir}/_staging")
    ex = build_extracts(tables, max_rows, staging=staged, date_format=date_format)
    write_extracts(ex, out_dir)
    return extract_counts(spark, out_dir)


# --------------------------------------------------------------------------- load


@dataclass(frozen=True)
class LoadResult:
    """A finished load: the published version and its outcome counts."""

    root: str
    version: int
    outcomes: DataFrame


def judged_tables(ex: Extracts) -> dict[str, DataFrame]:
    """The movie and fact extracts with an ``outcome`` per row."""
    return {"dim_pelicula": C.judge_movies(ex.movies), "fact_rating": C.judge_facts(ex.facts)}


def load_extracts(spark: SparkSession, ex: Extracts, target_root: str) -> LoadResult:
    """Apply the load rules and publish a new star version under ``target_root``.

    Judged rows are written once, the fact in one folder for each outcome, and the folder
    of loaded rows becomes the published fact. Dimensions are published before the fact;
    the rejected rows, each with its reason, are published as ``rejects_pelicula`` and
    ``rejects_fact``. Readers of the root see all new tables or none.
    """
    work = f"{target_root}/_work/{snapshot_token()}"
    judged = judged_tables(ex)
    movies = stage(spark, judged["dim_pelicula"], f"{work}/dim_pelicula")
    facts, loaded_path = _written_by_outcome(spark, judged["fact_rating"], f"{work}/fact_rating")
    tables = {
        "dim_pelicula": C.loaded_movies(movies),
        "dim_usuario": ex.users.select(F.col("customer_id").cast("int")),
        "dim_fecha": ex.dates,
        **({} if loaded_path else {"fact_rating": C.loaded_facts(facts)}),
        "rejects_pelicula": movies.filter(F.col("outcome") != C.OUTCOME_LOADED)
        .select(F.col("line_no").cast("string").alias("line_no"), "movie_id", "title",
                "year_of_release", F.col("outcome").alias("reason")),
        "rejects_fact": facts.filter(F.col("outcome") != C.OUTCOME_LOADED)
        .select("seq", *C.FACT_KEY, "rating_value", "kept_seq", F.col("outcome").alias("reason")),
    }
    carry = {"fact_rating": [loaded_path]} if loaded_path else {}
    version = snapshot.publish(spark, target_root, tables, carry=carry)
    outcomes = (C.outcome_counts("dim_pelicula", movies)
                .unionByName(_loaded_count(spark, target_root, version, "dim_usuario"))
                .unionByName(_loaded_count(spark, target_root, version, "dim_fecha"))
                .unionByName(C.outcome_counts("fact_rating", facts)))
    return LoadResult(target_root, version, outcomes)


def _written_by_outcome(spark: SparkSession, facts: DataFrame, path: str
                        ) -> tuple[DataFrame, str | None]:
    """Judged facts written with a folder for each outcome, and the folder of loaded rows
    (None when no row was loaded). Its stars have the fact table's type; the stars of all
    rows, out-of-range ones included, read back under their own name."""
    rows = (facts.withColumn("_stated", F.col("rating_value"))
            .withColumn("rating_value", F.col("rating_value").try_cast("tinyint")))
    # There are few outcomes: a task keeps a file open for each, instead of sorting its rows by outcome.
    open_files = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, "8")
    try:
        rows.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES, open_files)
    loaded = f"outcome={C.OUTCOME_LOADED}"
    schema = T.StructType([*(f for f in facts.schema if f.name not in ("rating_value", "outcome")),
                           T.StructField("_stated", T.IntegerType()),
                           T.StructField("outcome", T.StringType())])
    written = spark.read.schema(schema).parquet(path).withColumnRenamed("_stated", "rating_value")
    return written, f"{path}/{loaded}" if loaded in fs.list_dirs(spark, path) else None


def _loaded_count(spark: SparkSession, root: str, version: int, name: str) -> DataFrame:
    _, tables = snapshot.open_version(spark, root, version)
    return (tables[name].agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), F.lit(C.OUTCOME_LOADED).alias("outcome"),
                    "rows"))


def snapshot_token() -> str:
    """A unique name for one load's work folder."""
    return uuid.uuid4().hex[:12]


def load_warehouse(spark: SparkSession, extract_dir: str, target_root: str) -> LoadResult:
    """Load the four CSV extracts under ``extract_dir`` into a new star version.

    Each CSV is read with its declared schema, dimensions before the fact.
    """
    return load_extracts(spark, read_extracts(spark, extract_dir), target_root)


def open_star(spark: SparkSession, target_root: str) -> Star:
    """The newest complete star under ``target_root``."""
    _, t = snapshot.open_version(spark, target_root)
    return Star(t["dim_pelicula"], t["dim_usuario"], t["dim_fecha"], t["fact_rating"])


def star_counts(star: Star) -> DataFrame:
    """``table_name, rows`` for the four star tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
             for n, df in star.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_home(spark: SparkSession, tables_dir: str, stars_root: str) -> str:
    """The folder where full-history stars of the tables under ``tables_dir`` are
    published: ``stars_root/<digest of the code>-<digest of the input files>``, so
    changed inputs or code get a new home and a published star is never confused
    with one built from other inputs or by other code."""
    names = ("rating_files", "rating_lines", "title_lines")
    key = fs.fingerprint(spark, [f"{tables_dir.rstrip('/')}/{n}.parquet" for n in names])
    return f"{stars_root}/{_code_digest()}-{key}"


# Raised when a stream's stored state changes its form, so that old state is not read as new.
STREAM_FORMAT = 1


def stream_home(tables_dir: str, stars_root: str) -> str:
    """The folder of a stream's state. It is named after where the tables are, so the stream goes on
    where it stopped when they grow or when this library changes."""
    place = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{stars_root}/streams/v{STREAM_FORMAT}-{place}"


def _code_digest() -> str:
    """A digest of this library's source, so a star built by other code is not reused."""
    from pathlib import Path
    h = hashlib.sha1()
    for path in sorted(Path(__file__).resolve().parents[1].rglob("*.py")):
        h.update(path.read_bytes())
    return h.hexdigest()[:10]


def published_star(spark: SparkSession, tables_dir: str, tables: RawTables,
                   stars_root: str) -> Star:
    """The newest full-history star published for these inputs; when there is none
    yet, the full-history load runs first and publishes one."""
    home = star_home(spark, tables_dir, stars_root)
    if snapshot.published_versions(spark, f"{home}/star"):
        return open_star(spark, f"{home}/star")
    return full_history_load(spark, tables, home)


def full_history_load(spark: SparkSession, tables: RawTables, work_dir: str,
                      chunk_lines: int = DEFAULT_CHUNK_LINES) -> Star:
    """Uncapped extract and load of every bulk file; returns the published star.

    The extracts are staged as Parquet (not CSV) under ``work_dir/extract`` and the
    star is published under ``work_dir/star``.
    """
    staging = stage(spark, extract_ratings(bulk_lines(tables), None, chunk_lines),
                    f"{work_dir}/extract/_staging-{snapshot_token()}")
    ex = build_extracts(tables, None, staging=staging)
    load_extracts(spark, ex, f"{work_dir}/star")
    return open_star(spark, f"{work_dir}/star")


# --------------------------------------------------------------------------- deltas


@dataclass(frozen=True)
class MergeResult:
    """A finished delta merge: the new version, the judged delta rows and quarantine."""

    version: int
    judged: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class JudgedMerge:
    """Delta rows judged against one version of a star, not published yet."""

    tables: RawTables
    star_root: str
    version: int
    candidates: DataFrame
    judged: DataFrame


def _work_dir(spark: SparkSession, root: str) -> str:
    return fs.claim_folder(spark, f"{root}/_work/{snapshot_token()}")


def _judge(spark: SparkSession, tables: RawTables, star_root: str, candidates: DataFrame, work: str,
           version: int | None = None) -> JudgedMerge:
    from starmart.plans import deltas as D
    version, star = snapshot.open_version(spark, star_root, version)
    judged = stage(spark, D.judge_deltas(star["fact_rating"], candidates), f"{work}/judged-{snapshot_token()}")
    return JudgedMerge(tables, star_root, version, candidates, judged)


def judge_merge(spark: SparkSession, tables: RawTables, star_root: str,
                chunk_lines: int = DEFAULT_CHUNK_LINES, target_root: str | None = None,
                version: int | None = None) -> JudgedMerge:
    """Judge the delta files against a version (by default the newest) of the star.

    Delta ratings with a movie, a valid date and a star in 1..5 are ordered by
    ``(arrived_at, file_idx, line_no)``; a key already in the fact, or taken by an
    earlier delta row, is refused. Customers who were erased from the star take no part.
    """
    from starmart.plans import deltas as D
    from starmart.plans import erasure
    work = _work_dir(spark, target_root or star_root)
    wanted = erasure.without_erased(spark, star_root, "candidates", D.delta_candidates(tables, chunk_lines))
    candidates = stage(spark, wanted, f"{work}/candidates")
    return _judge(spark, tables, star_root, candidates, work, version)


def publish_merge(spark: SparkSession, merge: JudgedMerge, target_root: str | None = None,
                  on_newest: bool = True) -> MergeResult:
    """Publish judged delta rows as a new version under ``target_root`` (default: the star's own).

    Accepted rows are appended as new files of the fact table (loaded rows are never rewritten), new
    customers and dates join their dimensions, and malformed lines are written to a ``quarantine``
    table. The new version references the loaded files where they are, so nothing is copied.

    When another job has published to the star since the rows were judged, they are judged again
    against its newest version, so neither job's ratings are lost. ``on_newest=False`` publishes on
    top of the version that they were judged against, whatever came after it.
    """
    from starmart.functions.dates import date_attributes
    from starmart.plans import deltas as D
    from starmart.plans import erasure
    from starmart.sources.tables import delta_lines

    root, target = merge.star_root, target_root or merge.star_root
    while True:
        _, star = snapshot.open_version(spark, root, merge.version)
        paths = snapshot.table_paths(spark, root, merge.version)
        accepted = merge.judged.filter("accepted")
        users = (accepted.select(F.col("customer_id").cast("int")).distinct()
                 .join(star["dim_usuario"], "customer_id", "left_anti"))
        dates = (accepted.select("full_date").distinct()
                 .join(star["dim_fecha"].select("full_date"), "full_date", "left_anti")
                 .select(*date_attributes(F.col("full_date"))))
        new_tables = {
            "dim_usuario": users,
            "dim_fecha": dates,
            "fact_rating": D.new_fact_rows(merge.judged),
            "quarantine": erasure.without_erased(spark, root, "quarantine", D.quarantine(delta_lines(merge.tables))),
        }
        carry = {name: paths[name] for name in ("dim_pelicula", "dim_usuario", "dim_fecha",
                                                "fact_rating") if name in paths}
        try:
            version = snapshot.publish(spark, target, new_tables, carry=carry,
                                       based_on=merge.version if on_newest and target == root else None)
        except snapshot.StarChanged:
            merge = _judge(spark, merge.tables, root, merge.candidates, _work_dir(spark, root))
            continue
        _, published = snapshot.open_version(spark, target, version)
        return MergeResult(version, merge.judged, published["quarantine"])


def merge_deltas(spark: SparkSession, tables: RawTables, star_root: str,
                 chunk_lines: int = DEFAULT_CHUNK_LINES,
                 target_root: str | None = None) -> MergeResult:
    """Merge every delivered delta file into the newest star under ``star_root``: judge its rows,
    then publish them. Merging the same files again adds nothing."""
    merge = judge_merge(spark, tables, star_root, chunk_lines, target_root)
    return publish_merge(spark, merge, target_root)


# --------------------------------------------------------------------------- restart


class StopRequested(RuntimeError):
    """Raised by :func:`resumable_full_history_load` when asked to stop after a step."""


def _step(spark: SparkSession, work_dir: str, name: str, build) -> DataFrame:
    """Run one durable step: reuse its recorded output, or write a fresh attempt and
    record it. An attempt interrupted mid-write leaves an unrecorded folder that is
    never read, so no row is ever read twice."""
    marker = f"{work_dir}/steps/{name}/_DONE"
    done = fs.read_marker(spark, marker)
    if done:
        return spark.read.parquet(done)
    path = f"{work_dir}/steps/{name}/attempt-{snapshot_token()}"
    build().write.mode("errorifexists").parquet(path)
    fs.write_marker(spark, marker, path)
    return spark.read.parquet(path)


def resumable_full_history_load(spark: SparkSession, tables: RawTables, work_dir: str,
                                stop_after: int | None = None,
                                chunk_lines: int = DEFAULT_CHUNK_LINES) -> Star:
    """The full-history load as durable steps that a restart resumes.

    Each step's output is recorded in ``work_dir/steps`` only once it is completely
    written; a restart reuses recorded steps and redoes the rest. The star is then
    published under ``work_dir/star`` unless a complete version is already there.
    Every step is deterministic, so the finished star equals that of one
    uninterrupted run. ``stop_after`` stops the run after that many steps (for
    drills of the restart path).
    """
    steps_done = 0

    def tick() -> None:
        nonlocal steps_done
        steps_done += 1
        if stop_after is not None and steps_done >= stop_after:
            raise StopRequested(f"stopped after step {steps_done}")

    root = f"{work_dir}/star"
    if snapshot.published_versions(spark, root):
        return open_star(spark, root)
    staging = _step(spark, work_dir, "staging",
                    lambda: extract_ratings(bulk_lines(tables), None, chunk_lines))
    tick()
    ex = build_extracts(tables, None, staging=staging)
    movies = _step(spark, work_dir, "judged_movies", lambda: C.judge_movies(ex.movies))
    tick()
    facts = _step(spark, work_dir, "judged_facts", lambda: C.judge_facts(ex.facts))
    tick()
    users = _step(spark, work_dir, "users", lambda: ex.users)
    tick()
    dates = _step(spark, work_dir, "dates", lambda: ex.dates)
    tick()
    snapshot.publish(spark, root, {"dim_pelicula": C.loaded_movies(movies), "dim_usuario": users,
                                   "dim_fecha": dates, "fact_rating": C.loaded_facts(facts)})
    return open_star(spark, root)


def run_etl_files(spark: SparkSession, rating_paths: list[str], titles_path: str, out_dir: str,
                  max_rows: int | None = DEFAULT_MAX_ROWS) -> DataFrame:
    """The extract job straight from text files: rating files in list order (their
    names play no part) and the Latin-1 title catalogue. Returns ``table, rows``."""
    from starmart.sources.text_files import read_text_sources
    return run_etl(spark, read_text_sources(spark, rating_paths, titles_path), out_dir, max_rows)


def titled_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact extract under ``out_dir`` with the uncut title of each movie's first catalogue
    record: ``seq, customer_id, movie_id, date_key, rating_value, title`` (null when the
    catalogue lacks the movie)."""
    ex = read_extracts(spark, out_dir)
    titles = ex.movies.groupBy("movie_id").agg(F.min_by("title", "line_no").alias("title"))
    return (ex.facts.join(titles, "movie_id", "left")
            .select(*schemas.FACT_EXTRACT.fieldNames(), "title"))

"""One function per named job, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the raw Parquet tables ``rating_files``, ``rating_lines`` and
``title_lines``. Every job reads them whole; jobs that write (extracts, loads,
snapshots) do so under a fresh folder below the session's checkpoint directory and
return a DataFrame over what they wrote. Report jobs read the uncapped full-history
star that the full-history load published for the same input files (running that load
first when none is published yet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import constraints as C
from starmart.operators import lines as L
from starmart.operators import titles as T
from starmart.operators.positioning import number_in_order
from starmart.plans import analytics as A
from starmart.plans import approx as P
from starmart.plans import deliveries as V
from starmart.plans import deltas as D
from starmart.plans import extract as X
from starmart.plans import reports as R
from starmart.plans import star as S
from starmart.plans import warehouse as W
from starmart.session import new_run_dir
from starmart.sources.tables import all_lines, bulk_lines, read_raw_tables


def _stars_root(spark: SparkSession) -> str:
    from starmart.session import checkpoint_root
    return f"{checkpoint_root(spark)}/stars"


def _star(spark: SparkSession, tables_dir: str) -> S.Star:
    """The published full-history star of these tables (loaded first when missing)."""
    return W.published_star(spark, tables_dir, read_raw_tables(spark, tables_dir),
                            _stars_root(spark))


def _staging(spark: SparkSession, tables_dir: str, max_rows: int | None) -> DataFrame:
    return X.extract_ratings(bulk_lines(read_raw_tables(spark, tables_dir)), max_rows)


def _fact_extract(spark: SparkSession, tables_dir: str, max_rows: int | None) -> DataFrame:
    return S.build_fact_extract(_staging(spark, tables_dir, max_rows))


# ------------------------------------------------------------------- line-level steps


def ordered_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk lines as one sequence: ``pos, file_idx, line_no, line``."""
    lines = bulk_lines(read_raw_tables(spark, tables_dir))
    return number_in_order(lines, "pos").select("pos", "file_idx", "line_no", "line")


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, non-empty bulk lines: ``file_idx, line_no, text``."""
    return L.drop_blank_lines(bulk_lines(read_raw_tables(spark, tables_dir)))


def classify_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header or rating, and the header's movie id, for each non-blank bulk line."""
    lines = L.classify_lines(L.with_text(bulk_lines(read_raw_tables(spark, tables_dir))))
    return (lines.filter(F.col("kind") != L.KIND_BLANK)
            .select("file_idx", "line_no", "kind", "header_id"))


def carry_header_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bulk rating line with the movie of the nearest header above it."""
    pos = X.positioned_lines(bulk_lines(read_raw_tables(spark, tables_dir)))
    return (pos.filter(F.col("kind") == L.KIND_RATING)
            .select("file_idx", "line_no", "movie_id"))


def number_rating_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, file_idx, line_no`` of every bulk rating line, 1..N in file order."""
    pos = X.positioned_lines(bulk_lines(read_raw_tables(spark, tables_dir)))
    return (pos.filter(F.col("kind") == L.KIND_RATING)
            .select((F.col("ratings_before") + 1).alias("seq"), "file_idx", "line_no"))


def cap_rating_records(spark: SparkSession, tables_dir: str,
                       max_rows: int = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """The first ``max_rows`` bulk rating lines in file order."""
    pos = X.positioned_lines(bulk_lines(read_raw_tables(spark, tables_dir)), max_rows)
    seq = F.col("ratings_before") + 1
    return (pos.filter((F.col("kind") == L.KIND_RATING) & (seq <= max_rows))
            .select(seq.alias("seq"), "file_idx", "line_no"))


def parse_rating_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed rating lines of all files, split into fields."""
    return L.parse_rating_records(all_lines(read_raw_tables(spark, tables_dir)))


def decode_latin1_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalogue lines decoded as Latin-1."""
    return T.decode_titles(read_raw_tables(spark, tables_dir).title_lines)


def parse_title_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines split at their first two commas."""
    t = read_raw_tables(spark, tables_dir)
    return T.parse_title_records(T.decode_titles(t.title_lines))


def default_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The release year of each catalogue record, 1800 when not plain digits."""
    return (T.with_release_year(parse_title_records(spark, tables_dir))
            .select("line_no", "year_text", "year_of_release"))


def title_column_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles cut to 255 characters, with whether each was longer."""
    title, truncated = T.title_rule(F.col("title"))
    return parse_title_records(spark, tables_dir).select(
        "line_no", "movie_id", title.alias("title"), truncated.alias("truncated"))


# --------------------------------------------------------------- extract and load


def extract_ratings(spark: SparkSession, tables_dir: str,
                    max_rows: int | None = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """Capped staging rows of the bulk files."""
    return _staging(spark, tables_dir, max_rows)


def extract_with_rejects(spark: SparkSession, tables_dir: str,
                         max_rows: int | None = None) -> DataFrame:
    """Staging rows of all files, bulk and delta; malformed lines take no number and are
    written to a table of their own under the run's folder."""
    lines, run = all_lines(read_raw_tables(spark, tables_dir)), new_run_dir(spark, "with-rejects")
    W.stage(spark, L.malformed_lines(lines), f"{run}/rejects")
    return W.stage(spark, X.extract_ratings(lines, max_rows, on_malformed=X.REJECT), f"{run}/staging")


def build_movie_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movie extract of the whole catalogue."""
    t = read_raw_tables(spark, tables_dir)
    return T.movie_extract(t.title_lines).select("movie_id", "title", "year_of_release")


def build_user_dim(spark: SparkSession, tables_dir: str,
                   max_rows: int | None = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """Distinct customers of the capped staging rows."""
    return S.build_user_dim(_staging(spark, tables_dir, max_rows))


def build_date_dim(spark: SparkSession, tables_dir: str,
                   max_rows: int | None = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """Date dimension of the valid dates in the capped staging rows."""
    return S.build_date_dim(_staging(spark, tables_dir, max_rows))


def build_fact_extract(spark: SparkSession, tables_dir: str,
                       max_rows: int | None = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """The rating fact extract, before any load rule."""
    return _fact_extract(spark, tables_dir, max_rows)


def cap_fact_rows(spark: SparkSession, tables_dir: str,
                  max_rows: int = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """The first ``max_rows`` rows of the uncapped fact extract in seq order. The extract is
    written once, since the cap reads it several times."""
    fact = W.stage(spark, _fact_extract(spark, tables_dir, None), f"{new_run_dir(spark, 'capped')}/fact")
    return S.cap_fact_rows(fact, max_rows)


def valid_rating_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct staging date text with its strict parse."""
    return S.valid_rating_dates(_staging(spark, tables_dir, None))


def date_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, date_key`` of every uncapped staging row. The rows are written once for the date
    dimension and the lookup."""
    dates = _staging(spark, tables_dir, None).select("seq", "date")
    staging = W.stage(spark, dates, f"{new_run_dir(spark, 'date-keys')}/staging")
    return S.date_key_lookup(staging, S.build_date_dim(staging))


def rating_range_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped fact-extract rows whose star lies outside 1..5."""
    fact = _fact_extract(spark, tables_dir, None)
    return fact.filter(~C.in_star_range(F.col("rating_value")))


def primary_key_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows rejected by the fact key, each with the seq and star of the kept row."""
    judged = C.judge_facts(_fact_extract(spark, tables_dir, None), kept_rating=True)
    return (judged.filter(F.col("outcome") == C.OUTCOME_DUPLICATE)
            .select("seq", *C.FACT_KEY, "rating_value", "kept_seq", "kept_rating"))


def duplicate_rating_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys rated more than once (in-range rows), with copies and star agreement.

    Few rows share a key, so they move to it uncombined; its different stars are counted as bits.
    """
    fact = _fact_extract(spark, tables_dir, None).filter(C.in_star_range(F.col("rating_value")))
    star_bit = F.call_function("shiftleft", F.lit(1), F.col("rating_value"))
    return (fact.repartition(*C.FACT_KEY).groupBy(*C.FACT_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.bit_count(F.bit_or(star_bit)).cast("long").alias("distinct_stars"),
                 F.min_by("rating_value", "seq").alias("first_rating"))
            .filter(F.col("copies") >= 2))


def run_etl(spark: SparkSession, tables_dir: str,
            max_rows: int | None = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """Write the four CSV extracts and return each one's row count."""
    return W.run_etl(spark, read_raw_tables(spark, tables_dir), new_run_dir(spark, "etl"),
                     max_rows)


def export_movie_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the movie CSV and return its data lines, numbered from 1."""
    from starmart.sinks.csv import movie_csv_file, write_movie_csv
    from starmart.sources.text_files import numbered_lines
    out = new_run_dir(spark, "movie-csv")
    write_movie_csv(T.movie_extract(read_raw_tables(spark, tables_dir).title_lines), out)
    lines = numbered_lines(spark, [movie_csv_file(spark, out)])
    return (lines.filter(F.col("line_no") > 1)
            .select((F.col("line_no") - 1).alias("line_no"), F.col("raw").cast("string").alias("text")))


def csv_extract_round_trip(spark: SparkSession, tables_dir: str,
                           max_rows: int | None = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """Load the star from the CSV extracts and return the loaded movie table."""
    run = new_run_dir(spark, "round-trip")
    W.run_etl(spark, read_raw_tables(spark, tables_dir), f"{run}/extract", max_rows)
    W.load_warehouse(spark, f"{run}/extract", f"{run}/star")
    return W.open_star(spark, f"{run}/star").dim_pelicula


def load_warehouse(spark: SparkSession, tables_dir: str,
                   max_rows: int | None = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """Run the extract, load its CSV folders and return the load outcome counts."""
    run = new_run_dir(spark, "warehouse")
    W.run_etl(spark, read_raw_tables(spark, tables_dir), f"{run}/extract", max_rows)
    return W.load_warehouse(spark, f"{run}/extract", f"{run}/star").outcomes


def load_diagnostics(spark: SparkSession, tables_dir: str,
                     max_rows: int | None = X.DEFAULT_MAX_ROWS) -> DataFrame:
    """One outcome per capped staging row, counted; a sample of rejects is kept."""
    out = new_run_dir(spark, "diagnostics")
    staging = W.stage(spark, _staging(spark, tables_dir, max_rows), f"{out}/staging")
    judged = C.diagnose_staging(staging)
    staged = W.stage(spark, judged, f"{out}/outcomes")
    C.rejected_sample(staged).write.parquet(f"{out}/rejected_sample")
    return staged.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


def full_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uncapped extract and load, published as a new version of the star that the
    reports read; returns the loaded row count of each star table."""
    home = W.star_home(spark, tables_dir, _stars_root(spark))
    star = W.full_history_load(spark, read_raw_tables(spark, tables_dir), home)
    return W.star_counts(star)


# ----------------------------------------------------------------------------- reports


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.table_counts(_star(spark, tables_dir))


def top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_movies(_star(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rating_distribution(_star(spark, tables_dir))


def yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_trend(_star(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_users(_star(spark, tables_dir))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.movie_rating_stats(_star(spark, tables_dir))


def top_movies_min_votes(spark: SparkSession, tables_dir: str, min_votes: int = 100,
                         k: int = 10) -> DataFrame:
    return R.top_movies_min_votes(_star(spark, tables_dir), min_votes, k)


def orphan_fact_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return C.audit_foreign_keys(star.fact_rating, {"movie_id": star.dim_pelicula,
                                                   "customer_id": star.dim_usuario,
                                                   "date_key": star.dim_fecha})


def release_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.release_year_profile(_star(spark, tables_dir))


def rating_distribution_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rating_distribution_by_year(_star(spark, tables_dir))


def top_movies_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_movies_per_year(_star(spark, tables_dir))


def movie_star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.movie_star_histogram(_star(spark, tables_dir))


def movie_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.movie_median_rating(_star(spark, tables_dir))


def date_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.date_coverage_gaps(_star(spark, tables_dir))


def duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.duplicate_titles(_star(spark, tables_dir))


def movie_rating_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.movie_rating_span(_star(spark, tables_dir))


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.yearly_growth(_star(spark, tables_dir))


def cumulative_daily_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.cumulative_daily_ratings(_star(spark, tables_dir))


def customer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_activity(_star(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.monthly_trend(_star(spark, tables_dir))


def calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.calendar_rollup(_star(spark, tables_dir))


def weekly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekly_activity(_star(spark, tables_dir))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.unrated_movies(_star(spark, tables_dir))


def movie_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.movie_rating_trend(_star(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_retention(_star(spark, tables_dir))


def title_year_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.title_year_outliers(_star(spark, tables_dir))


def movie_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title and release year the catalogue has given each movie."""
    return T.title_history(T.movie_extract(read_raw_tables(spark, tables_dir).title_lines))


def approx_yearly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_yearly_active_users(_star(spark, tables_dir))


def approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_heavy_hitter_movies(_star(spark, tables_dir))


def approx_movie_median_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_movie_median_rating(_star(spark, tables_dir))


def sampled_rating_distribution(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    return P.sampled_rating_distribution(_star(spark, tables_dir), fraction, seed)


def rating_bias_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rating_bias_baseline(_star(spark, tables_dir))


def movie_pair_cooccurrence(spark: SparkSession, tables_dir: str, min_co: int = 25) -> DataFrame:
    from starmart.plans.pairs import movie_pair_cooccurrence as pairs
    return pairs(_star(spark, tables_dir), min_co)


def als_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Train the factor model and recommend ``k`` unseen catalogued movies per customer."""
    from starmart.plans import recommend
    star = _star(spark, tables_dir)
    return recommend.recommend_unseen(star, recommend.train(star), k)


def movie_similarity(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar movies of every catalogued movie by the factor model. The movies'
    vectors are written as a table, and the similarities follow from it."""
    from starmart.plans import recommend
    star = _star(spark, tables_dir)
    vectors = recommend.movie_directions(star, recommend.train(star))
    return recommend.similar_movies(W.stage(spark, vectors, f"{new_run_dir(spark, 'similarity')}/vectors"), k)


def movie_reception_periods(spark: SparkSession, tables_dir: str, min_gain: float = 10) -> DataFrame:
    """Periods within which each movie's mean rating stays the same."""
    from starmart.plans.reception import movie_reception_periods as periods
    return periods(_star(spark, tables_dir).fact_rating, min_gain)


def active_customers_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one summary of each month's customers and answer every period from these alone."""
    from starmart.plans import summaries
    star = _star(spark, tables_dir)
    monthly = summaries.monthly_summaries(star.fact_rating, star.dim_fecha)
    return summaries.active_customers(W.stage(spark, monthly, f"{new_run_dir(spark, 'monthly')}/customers"))


# ------------------------------------------------------------------------------ deltas


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write malformed lines of all files as their own table and return it."""
    out = new_run_dir(spark, "quarantine")
    q = D.quarantine(all_lines(read_raw_tables(spark, tables_dir)))
    return W.stage(spark, q, f"{out}/quarantine")


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.file_ingest_audit(read_raw_tables(spark, tables_dir))


def late_rating_report(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    return D.late_rating_report(read_raw_tables(spark, tables_dir), lag_days)


def _merged(spark: SparkSession, tables_dir: str) -> tuple[str, W.MergeResult]:
    """Merge the delta files into the published full-history star, publishing the
    result in a fresh folder (the full-history star itself stays as it is)."""
    tables = read_raw_tables(spark, tables_dir)
    _star(spark, tables_dir)
    home = W.star_home(spark, tables_dir, _stars_root(spark))
    run = new_run_dir(spark, "merge")
    return run, W.merge_deltas(spark, tables, f"{home}/star", target_root=f"{run}/star")


def incremental_file_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table after merging all delta files into the full-history star."""
    run, _ = _merged(spark, tables_dir)
    return W.open_star(spark, f"{run}/star").fact_rating


def conflicting_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delta rows refused by the key rule although their star differs."""
    _, result = _merged(spark, tables_dir)
    return D.conflicting_corrections(result.judged)


def _deliveries(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The receipts and the lines of repeated deliveries."""
    return tuple(spark.read.parquet(f"{tables_dir}/{name}.parquet")
                 for name in ("file_receipts", "redelivered_lines"))


def verify_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's actual size and MD5, whether it is intact, and what it is a copy of."""
    receipts, redelivered = _deliveries(spark, tables_dir)
    return V.verify_deliveries(receipts, read_raw_tables(spark, tables_dir).rating_lines, redelivered)


def restate_redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table once every delta file counts with its latest intact delivery.

    The deltas are merged anew into the full-history star and published as one version, so
    ratings that only replaced content held are gone.
    """
    _star(spark, tables_dir)
    home, run = W.star_home(spark, tables_dir, _stars_root(spark)), new_run_dir(spark, "restate")
    W.merge_deltas(spark, _restated(spark, tables_dir, run), f"{home}/star", target_root=f"{run}/star")
    return W.open_star(spark, f"{run}/star").fact_rating


def _restated(spark: SparkSession, tables_dir: str, run: str):
    """The raw tables in which each delta file has the lines of its latest intact delivery."""
    verified = W.stage(spark, verify_deliveries(spark, tables_dir), f"{run}/verified")
    return V.restated_tables(read_raw_tables(spark, tables_dir), verified, _deliveries(spark, tables_dir)[1])


def restatement_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What corrected deliveries change in the star: one row for each fact key that differs."""
    return V.fact_changes(incremental_file_merge(spark, tables_dir), restate_redelivered_files(spark, tables_dir))


def delivery_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delta file, the days between its first delivery and its first intact one."""
    receipts, _ = _deliveries(spark, tables_dir)
    verified = W.stage(spark, verify_deliveries(spark, tables_dir), f"{new_run_dir(spark, 'delays')}/verified")
    return V.delivery_delays(read_raw_tables(spark, tables_dir).rating_files, receipts, verified)


def clean_up_star_versions(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Publish the loaded star, the star with all deltas and the star with corrected deltas as three
    versions, clean up, and return the fact rows of every version that is left. What was removed is
    written as a table beside them."""
    from starmart.sinks import snapshot
    tables, run = read_raw_tables(spark, tables_dir), new_run_dir(spark, "versions")
    root = f"{run}/star"
    first = snapshot.publish(spark, root, _star(spark, tables_dir).tables())
    W.merge_deltas(spark, tables, root)
    restated = W.judge_merge(spark, _restated(spark, tables_dir, run), root, version=first)
    W.publish_merge(spark, restated, on_newest=False)
    removed = snapshot.clean_up(spark, root, keep)
    spark.createDataFrame(removed, "path string, deleted boolean").write.parquet(f"{run}/removed")
    return R.union_all(*(
        snapshot.open_version(spark, root, v)[1]["fact_rating"].select(F.lit(v).cast("int").alias("snapshot"), "*")
        for v in snapshot.published_versions(spark, root)))


def score_rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error of the bias model, fitted on the full-history star, on the ratings that the
    delta files add to it."""
    run, merged = _merged(spark, tables_dir)
    biases = W.stage(spark, P.rating_bias_baseline(_star(spark, tables_dir)), f"{run}/biases")
    return P.score_predictions(biases, D.new_fact_rows(merged.judged))


# ------------------------------------------------------------------- sinks and layout


def fact_table_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star with a clustered layout; return January 2005 read back from it."""
    from starmart.sinks import layout, snapshot
    star = _star(spark, tables_dir)
    root = new_run_dir(spark, "laid-out")
    version = snapshot.publish(spark, root, star.tables(), layout=layout.LAYOUT)
    fact_path = snapshot.table_paths(spark, root, version)["fact_rating"][0]
    return layout.read_fact_range(spark, fact_path, 20050101, 20050131)


def publish_star_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the star as version 1 of an empty target; return the newest version's counts."""
    from starmart.sinks import snapshot
    root = new_run_dir(spark, "snapshots")
    snapshot.publish(spark, root, _star(spark, tables_dir).tables())
    version, tables = snapshot.open_version(spark, root)
    counts = W.star_counts(S.Star(tables["dim_pelicula"], tables["dim_usuario"],
                                  tables["dim_fecha"], tables["fact_rating"]))
    return counts.withColumn("snapshot", F.lit(version).cast("int"))


def jdbc_star_export(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Export the star over JDBC twice (the second replaces the first) and return the
    row counts read back from the database.

    Without ``url`` an in-memory Derby database of this process is the target; it is
    only visible inside this JVM, so use a real database URL on a cluster.
    """
    import uuid

    from starmart.sinks import jdbc
    target = url or f"jdbc:derby:memory:starmart_{uuid.uuid4().hex[:8]};create=true"
    star = _star(spark, tables_dir)
    jdbc.export_star(spark, star, target)
    jdbc.export_star(spark, star, target)
    return R.union_all(*(jdbc.count_rows(spark, target, name) for name in jdbc.ORDER))


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full-history load as a job that may be stopped at any moment and started again;
    returns the finished star's counts. Its progress is kept in a folder named after the
    inputs, so a new process goes on where the last one stopped."""
    home = f"{W.star_home(spark, tables_dir, _stars_root(spark))}/resumable"
    return W.star_counts(W.resumable_full_history_load(spark, read_raw_tables(spark, tables_dir), home))


# -------------------------------------------------------------------------- streaming


def _streamed(spark: SparkSession, tables_dir: str):
    """The stream's state after everything available; it resumes what an earlier process did."""
    from starmart.streaming import ingest
    return ingest(spark, tables_dir, W.stream_home(tables_dir, _stars_root(spark)))


def stream_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the manifest through ingestion; return the resulting fact table."""
    return _streamed(spark, tables_dir).fact()


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the manifest; return accepted ratings and star sums per rating date."""
    return _streamed(spark, tables_dir).daily_counts()


def stream_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the manifest; return each movie's running count and mean rating."""
    from starmart.streaming import movie_stats
    return movie_stats(_streamed(spark, tables_dir))

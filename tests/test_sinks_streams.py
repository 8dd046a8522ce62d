"""Snapshots, layout, restart, streaming, approximations and plan shapes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators import constraints as C
from starmart.plans import approx as P
from starmart.plans import warehouse as W
from starmart.sinks import fs, layout, snapshot
from starmart.sources.tables import read_raw_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def star(spark, sf001):
    return jobs._star(spark, sf001)


def test_failed_publish_is_invisible(spark, star):
    root = tempfile.mkdtemp(prefix="snap-")
    v1 = snapshot.publish(spark, root, star.tables())
    broken = star.fact_rating.select(F.raise_error(F.lit("stop")).alias("x"))
    with pytest.raises(Exception):
        snapshot.publish(spark, root, {"dim_pelicula": star.dim_pelicula, "fact_rating": broken})
    version, tables = snapshot.open_version(spark, root)
    assert version == v1 and set(tables) == set(star.tables())
    assert tables["fact_rating"].count() == star.fact_rating.count()


def test_layout_prunes_and_pushes_filters(spark, star):
    root = tempfile.mkdtemp(prefix="layout-")
    v = snapshot.publish(spark, root, star.tables(), layout=layout.LAYOUT)
    path = snapshot.table_paths(spark, root, v)["fact_rating"][0]
    jan = layout.read_fact_range(spark, path, 20050101, 20050131)
    plan = _plan(jan)
    assert "PartitionFilters" in plan and "PushedFilters" in plan and "date_key" in plan
    expected = star.fact_rating.filter(F.col("date_key").between(20050101, 20050131))
    assert sorted(map(tuple, jan.collect())) == sorted(map(tuple, expected.collect()))


def test_each_filter_skips_most_files(spark, star, tmp_path):
    """Counts the files whose statistics rule out a filter on one column alone."""
    import pyarrow.parquet as pq
    fact, path = star.fact_rating, str(tmp_path / "fact")
    layout.write_fact(fact, path, rows_per_file=fact.count() // 64)
    files = [pq.read_metadata(p) for p in sorted((tmp_path / "fact").rglob("*.parquet"))]

    def skipped(column: str, value: int) -> float:
        skips = 0
        for meta in files:
            at = [c.name for c in meta.schema].index(column)
            stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
            skips += all(value < s.min or value > s.max for s in stats)
        return skips / len(files)

    def typical(column: str) -> float:
        values = [r[0] for r in fact.select(column).distinct().collect()]
        return sum(skipped(column, v) for v in values) / len(values)

    assert len(files) > 100
    assert min(typical("rating_value"), typical("movie_id"), typical("date_key")) > 0.5
    back = spark.read.parquet(path).select(*fact.columns)
    assert back.exceptAll(fact).isEmpty() and back.count() == fact.count()


def test_restart_equals_uninterrupted(spark, sf001):
    tables = read_raw_tables(spark, sf001)
    once = W.resumable_full_history_load(spark, tables, tempfile.mkdtemp(prefix="once-"))
    run = tempfile.mkdtemp(prefix="again-")
    for step in (1, 3):
        with pytest.raises(W.StopRequested):
            W.resumable_full_history_load(spark, tables, run, stop_after=step)
    again = W.resumable_full_history_load(spark, tables, run)
    for name, df in once.tables().items():
        assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.tables()[name].collect()))


def test_a_load_sorts_fact_rows_by_one_number_first(spark):
    least, most = -2**31, 2**31 - 1
    keys = [(c, m) for c in (least, -1, 0, 1, most) for m in (least, -1, 0, 1, most)]
    rows = [(seq, *key, 20040101, 3) for seq, key in enumerate(keys + keys, 1)]
    judged = C.judge_facts(spark.createDataFrame(
        rows, "seq bigint, customer_id int, movie_id int, date_key int, rating_value int"))
    assert {r.seq: r.kept_seq for r in judged.collect()} == {s: (s - 1) % len(keys) + 1 for s, *_ in rows}
    assert "Sort [_near" in judged._jdf.queryExecution().executedPlan().toString()


def test_a_load_leaves_the_session_settings_alone(spark, sf001):
    before = spark.conf.get(W._OPEN_FILES)
    W.full_history_load(spark, read_raw_tables(spark, sf001), tempfile.mkdtemp(prefix="load-"))
    assert spark.conf.get(W._OPEN_FILES) == before


def test_a_stream_goes_on_when_the_tables_grow(spark, sf001, tmp_path):
    tables = str(tmp_path)
    files = spark.read.parquet(f"{sf001}/rating_files.parquet")
    lines = spark.read.parquet(f"{sf001}/rating_lines.parquet")
    late = files.agg(F.max("file_idx")).first()[0]
    lines.filter(F.col("file_idx") != late).write.parquet(f"{tables}/rating_lines.parquet")
    files.filter(F.col("file_idx") != late).coalesce(1).write.parquet(f"{tables}/rating_files.parquet")
    first = jobs._streamed(spark, tables)
    n_commits = len(first.commits())
    assert first.taken_files().filter(F.col("file_idx") == late).isEmpty()

    # A delivery arrives: its lines join the table, and its manifest lands beside the others.
    lines.filter(F.col("file_idx") == late).write.mode("append").parquet(f"{tables}/rating_lines.parquet")
    files.write.parquet(f"{tables}/rating_files_2.parquet")
    second = jobs._streamed(spark, tables)
    assert second.root == first.root
    new = second.commits()[n_commits:]
    assert [r.file_idx for c in new for r in spark.read.parquet(c["files"]).collect()] == [late]
    merged = jobs.incremental_file_merge(spark, sf001)
    assert sorted(map(tuple, second.fact().collect())) == sorted(map(tuple, merged.collect()))


def test_approximations_within_bounds(spark, star):
    exact = {r.year: r.usuarios_activos for r in
             jobs.R.yearly_trend(star).collect()}
    est = {r.year: r.usuarios_activos_est for r in P.approx_yearly_active_users(star).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    med = {r.movie_id: r.median_rating for r in jobs.A.movie_median_rating(star).collect()}
    approx = {r.movie_id: (r.total_ratings, r.median_est)
              for r in P.approx_movie_median_rating(star).collect()}
    assert set(med) == set(approx)
    assert all(approx[m][1] == med[m] for m in med if approx[m][0] <= 50)
    total = star.fact_rating.count()
    counts = {r.movie_id: r.c for r in star.fact_rating.groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("c")).collect()}
    hitters = {r.movie_id: r.est_ratings for r in P.approx_heavy_hitter_movies(star).collect()}
    assert {m for m, c in counts.items() if c >= 0.01 * total} <= set(hitters)
    assert all(counts[m] >= 0.005 * total for m in hitters)


def test_sample_is_reproducible(spark, star):
    a = sorted(map(tuple, P.sample_fact(star.fact_rating, 0.1, 7).collect()))
    b = sorted(map(tuple, P.sample_fact(star.fact_rating.repartition(3), 0.1, 7).collect()))
    assert a == b and 0 < len(a) < star.fact_rating.count()


def test_plans_stay_in_the_jvm(spark, sf001):
    for name in ("top_movies", "top_users", "yearly_trend", "table_counts"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    assert "TakeOrderedAndProject" in _plan(jobs.top_movies(spark, sf001))
    assert "TakeOrderedAndProject" in _plan(jobs.top_users(spark, sf001))
    staging = jobs.extract_ratings(spark, sf001, None)
    plan = _plan(staging)
    assert "BatchEvalPython" not in plan and "Window" in plan


def test_duplicate_titles_fold_case_and_accents(spark):
    from starmart.plans.analytics import duplicate_titles
    from starmart.plans.star import Star
    # Made-up catalogue rows for the test.
    movies = spark.createDataFrame(
        [(1, "Café Étoile", 2000), (2, "CAFE ETOILE", 2001), (3, "Straße", 1990),
         (4, "STRASSE", 1991), (5, "Sør", 1980), (6, "Sor", 1981), (7, "", 1800), (8, "", 1800),
         (9, "Cafe  Etoile", 1999)],
        "movie_id int, title string, year_of_release smallint")
    empty = spark.createDataFrame([], "customer_id int")
    star = Star(movies, empty, empty, empty)
    got = sorted((r.title, r.movies, tuple(r.movie_ids)) for r in duplicate_titles(star).collect())
    assert got == [("", 2, (7, 8)), ("Café Étoile", 2, (1, 2)), ("Straße", 2, (3, 4))]


def test_merging_twice_adds_nothing(spark, sf001):
    tables = read_raw_tables(spark, sf001)
    run = tempfile.mkdtemp(prefix="merge-")
    W.full_history_load(spark, tables, run)
    first = W.merge_deltas(spark, tables, f"{run}/star")
    n1 = W.open_star(spark, f"{run}/star").fact_rating.count()
    second = W.merge_deltas(spark, tables, f"{run}/star")
    assert second.version == first.version + 1
    assert W.open_star(spark, f"{run}/star").fact_rating.count() == n1
    assert second.judged.filter("accepted").count() == 0

"""Line format rules: trimming, malformed lines within and past the cap, edge inputs.

All rating and title lines here are made up for the tests.
"""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.errors import PySparkException
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.operators import lines as L
from starmart import jobs
from starmart.plans import extract as X
from starmart.plans.star import build_fact_extract
from starmart.sources.tables import bulk_lines, read_raw_tables

from fixture_tables import write_tables


def _tables(lines, kind="bulk", titles=(b"1,2000,A",)):
    root = tempfile.mkdtemp(prefix="lines-")
    return write_tables(root, [{"file_idx": 0, "name": "f.txt", "kind": kind, "lines": lines}],
                        list(titles))


@pytest.mark.parametrize("bad", ["10,5", "10,5,2005-01-01,x", "10,4.0,2005-01-01", "abc:"])
def test_malformed_line_within_cap_fails(spark, bad):
    root = _tables(["1:", "10,5,2005-01-01", bad, "11,4,2005-01-02"])
    with pytest.raises(PySparkException):
        jobs.extract_ratings(spark, root).collect()
    with pytest.raises(PySparkException):
        jobs.build_date_dim(spark, root).collect()


@pytest.mark.parametrize("bad", ["10,5", "10,5,2005-01-01,x", "10,4.0,2005-01-01"])
def test_malformed_line_past_cap_is_ignored(spark, bad):
    root = _tables(["1:", "10,5,2005-01-01", "11,4,2005-01-02", bad])
    rows = jobs.extract_ratings(spark, root, max_rows=2).collect()
    assert len(rows) == 2


def test_white_space_variants_equal_clean_line(spark):
    root = _tables(["1:\r", "\t10,5,2005-01-01\r", "\xa011,4,2005-01-02\xa0", "  12,3,2005-01-03 "])
    rows = sorted(tuple(r) for r in jobs.extract_ratings(spark, root).collect())
    assert rows == [(1, 1, 10, 5, "2005-01-01"), (2, 1, 11, 4, "2005-01-02"),
                    (3, 1, 12, 3, "2005-01-03")]


def test_degenerate_inputs_do_not_crash(spark):
    root = _tables(["1:", "2:", "10,5,"])
    assert jobs.extract_ratings(spark, root).count() == 1
    assert jobs.build_date_dim(spark, root).count() == 0
    assert jobs.build_fact_extract(spark, root).count() == 0
    empty = _tables(["1:", "2:"])
    assert jobs.table_counts(spark, empty).count() == 4


def test_titles_edge_cases(spark):
    titles = [b"7,2000,", b"8,1999,back\\slash", b"9,1998," + b"x" * 300, b"  ", b"10,2001"]
    root = _tables(["1:", "10,5,2005-01-01"], titles=titles)
    movies = {r.movie_id: r.title for r in jobs.build_movie_dim(spark, root).collect()}
    assert movies[7] == "" and movies[8] == "back\\slash" and len(movies[9]) == 300
    rules = {r.movie_id: (len(r.title), r.truncated) for r in jobs.title_column_rules(spark, root).collect()}
    assert rules[9] == (255, True) and rules[7] == (0, False)
    loaded = {r.movie_id: r.title for r in jobs.csv_extract_round_trip(spark, root).collect()}
    assert loaded[7] == "" and loaded[8] == "back\\slash" and len(loaded[9]) == 255


def test_correction_after_out_of_range_star_loads(spark):
    root = _tables(["1:", "10,9,2005-01-01", "10,4,2005-01-01"])
    facts = [tuple(r) for r in jobs.incremental_file_merge(spark, root).collect()]
    assert facts == [(10, 1, 20050101, 4)]


def test_rounding_half_up(spark):
    # 32 ratings adding up to 33: mean 1.03125 rounds to 1.0313.
    lines = ["1:"] + [f"{i},1,2005-01-01" for i in range(1, 32)] + ["99,2,2005-01-01"]
    root = _tables(lines)
    row = jobs.movie_rating_stats(spark, root).collect()[0]
    assert str(row.avg_rating) == "1.0313"


block = st.lists(st.tuples(st.integers(1, 2 ** 31 - 1), st.integers(1, 5),
                           st.dates(min_value=__import__("datetime").date(1999, 1, 1),
                                    max_value=__import__("datetime").date(2005, 12, 31))),
                 max_size=6)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 500), block), min_size=1, max_size=5),
       st.integers(1, 4))
def test_render_then_parse_is_identity(spark, blocks, chunk):
    lines, expected = [], []
    for movie, ratings in blocks:
        lines.append(f"{movie}:")
        for cust, star, day in ratings:
            lines.append(f"{cust},{star},{day.isoformat()}")
            expected.append((movie, cust, star, day.isoformat()))
    tables = read_raw_tables(spark, _tables(lines))
    got = X.extract_ratings(bulk_lines(tables), None, chunk_lines=chunk).orderBy("seq").collect()
    assert [(r.movie_id, r.customer_id, r.rating, r.date) for r in got] == expected
    assert [r.seq for r in got] == list(range(1, len(expected) + 1))


# The JVM never compiles a method with more bytes of code than this.
COMPILED_BYTES = 8000


@pytest.mark.parametrize("on_malformed", [X.FAIL, X.REJECT])
def test_generated_code_is_short_enough_to_be_compiled(spark, on_malformed):
    lines = bulk_lines(read_raw_tables(spark, _tables(["1:", "10,5,2005-01-01"])))
    fact = build_fact_extract(X.extract_ratings(lines, None, on_malformed=on_malformed))
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = debug.codegenString(fact.select("*")._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) <= COMPILED_BYTES


@pytest.mark.parametrize("job", [jobs.cap_fact_rows, jobs.date_key_lookup])
def test_lines_are_parsed_once_for_several_uses(spark, job):
    found = job(spark, _tables(["1:", "10,5,2005-01-01", "11,4,2005-02-30", "12,3,2005-01-02"]))
    assert not any("rating_lines" in path for path in found.inputFiles())
    assert {r.seq: r.date_key for r in found.collect() if r.date_key} == {1: 20050101, 3: 20050102}


def test_a_refused_rating_names_the_kept_one(spark):
    found = jobs.primary_key_first_wins(spark, _tables(
        ["1:", "10,9,2005-01-01", "10,5,2005-01-01", "10,4,2005-01-01", "11,4,2005-01-01"]))
    assert [tuple(r) for r in found.collect()] == [(3, 10, 1, 20050101, 4, 2, 5)]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString().split("Window")[0]


def test_repeated_keys_are_counted_without_copying_rows(spark):
    # Made-up ratings: customer 10 rates movie 1 three times on one day, with two different stars.
    root = _tables(["1:", "10,5,2005-01-01", "10,3,2005-01-01", "10,5,2005-01-01", "10,9,2005-01-01",
                    "11,4,2005-01-01", "12,1,2005-01-01", "12,1,2005-01-01"])
    found = jobs.duplicate_rating_keys(spark, root)
    assert sorted((r.customer_id, r.copies, r.distinct_stars, r.first_rating) for r in found.collect()) == [
        (10, 3, 2, 5), (12, 2, 1, 1)]
    assert "count(distinct" not in found._jdf.queryExecution().optimizedPlan().toString().lower()


def test_fields_are_cut_out_of_the_text(spark):
    """Made-up lines. No list of parts is built for a line, which took most of the parsing time."""
    lines = ["1,2,2005-01-01", " 7 , +3 ,x", "1,2", "1", ",,", "1,2,", "1,2,3,4", "1,2,,", "a,2,b", "5\u00a0,\u00a04,d"]
    rows = spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], "file_idx long, line_no long, line string")
    parsed = L.with_rating_fields(L.classify_lines(L.with_text(rows)))
    assert "split(" not in parsed._jdf.queryExecution().optimizedPlan().toString()
    got = {r.line_no: (r.customer_id, r.rating, r.date, r.malformed_reason) for r in parsed.collect()}
    count, number = (None, None, None, L.REASON_FIELD_COUNT), (None, None, None, L.REASON_NOT_INTEGER)
    assert [got[i] for i in range(len(lines))] == [
        (1, 2, "2005-01-01", None), (7, 3, "x", None), count, count, number, (1, 2, "", None), count, count, number,
        (5, 4, "d", None)]

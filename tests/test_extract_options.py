"""Malformed lines, other date formats, the bounded read of capped runs, odd years.

The rating lines are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import session
from starmart.functions.dates import parse_date_strict
from starmart.operators.lines import classify_lines, malformed_lines, with_rating_fields, with_text
from starmart.operators.positioning import position_lines
from starmart.sources.tables import lines_of_stored_files
from starmart.operators.titles import release_year
from starmart.plans import extract as X

FILES = {0: ["1:", "10,5,2005-01-01", "bad", "", "11,4,2005-01-02"], 3: ["12,4.0,2005-01-01", "2:", "13,1,x"]}


def _lines(spark, files):
    rows = [(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_idx long, line_no long, line string")


def test_every_action_fails_on_a_malformed_line_within_the_cap(spark):
    lines = _lines(spark, FILES)
    for act in (lambda df: df.count(), lambda df: df.select("seq").collect(), lambda df: df.isEmpty()):
        with pytest.raises(Exception, match="malformed rating line"):
            act(X.extract_ratings(lines, None).filter("movie_id >= 0") if act is None
                else X.extract_ratings(lines, None))
    assert X.extract_ratings(lines, 1).count() == 1


def test_rejected_lines_take_no_number(spark):
    lines = _lines(spark, FILES)
    kept = X.extract_ratings(lines, None, on_malformed=X.REJECT)
    assert sorted(map(tuple, kept.collect())) == [
        (1, 1, 10, 5, "2005-01-01"), (2, 1, 11, 4, "2005-01-02"), (3, 2, 13, 1, "x")]
    assert sorted((r.file_idx, r.line_no, r.reason) for r in malformed_lines(lines).collect()) == [
        (0, 3, "field_count"), (3, 1, "not_integer")]
    capped = X.extract_ratings(lines, 2, on_malformed=X.REJECT)
    assert sorted(r.customer_id for r in capped.collect()) == [10, 11]
    with pytest.raises(ValueError):
        X.extract_ratings(lines, on_malformed="ignore")


def test_capped_runs_read_no_further_than_needed(spark):
    files = {i: [f"{i}:"] + [""] * 50 + [f"{c},3,2005-01-01" for c in range(100)] for i in range(8)}
    lines = _lines(spark, files)
    for cap in (1, 60, 130, 799, 800, 5000):
        got = X.extract_ratings(lines, cap, chunk_lines=16)
        whole = X.extract_ratings(lines, None, chunk_lines=16).filter(F.col("seq") <= cap)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))
    # Lines far past the cap are never looked at.
    late = lines.withColumn("line", F.when(F.col("file_idx") > 5, F.raise_error(F.lit("read too far")))
                            .otherwise(F.col("line")))
    assert X.extract_ratings(late, 100, chunk_lines=16).count() == 100


@pytest.mark.parametrize("date_format, good, bad", [
    ("dd/MM/yyyy", "03/02/2005", ["3/2/2005", "30/02/2005", "02/13/2003", "2005-02-03", "", " 03/02/2005"]),
    ("yyyy.MM.dd", "2005.02.03", ["2005-02-03", "2005x02x03", "2005.02.30"])])
def test_only_the_declared_format_is_a_date(spark, date_format, good, bad):
    df = spark.createDataFrame([(t,) for t in [good, *bad]], "t string")
    got = [r.d for r in df.select(parse_date_strict(F.col("t"), date_format).alias("d")).collect()]
    assert str(got[0]) == "2005-02-03" and got[1:] == [None] * len(bad)


def test_unknown_date_formats_are_refused():
    for date_format in ("dd/MM", "yyyy-MM-dd HH", "yyyy-M-dd"):
        with pytest.raises(ValueError):
            parse_date_strict(F.lit("x"), date_format)


def test_release_year_is_never_null(spark):
    texts = ["2003", "NULL", "", " 1999", "1999.0", "99999", "12345678901234567890", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.y for r in df.select(release_year(F.col("t")).alias("y")).collect()] == [2003] + [1800] * 7


def test_local_folders_are_for_local_mode_only():
    assert session._is_local("local") and session._is_local("local[4]")
    assert not session._is_local("local-cluster[2,1,1024]") and not session._is_local("yarn")


def test_quick_look_hides_no_malformed_line(spark):
    # Made-up lines around the usual spelling.
    texts = ["10,5,2005-01-01", "10,5,", "10,5", "10,5,2005-01-01,x", "10,,2005-01-01", "x,5,2005-01-01",
             "9999999999,5,2005-01-01", "+10,5,2005-01-01", "10,5,a:", " 10,5,b\n", "7:", "", ",,", "10,5,\n,"]
    lines = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)], "file_idx long, line_no long, line string")
    parsed = with_rating_fields(classify_lines(with_text(lines))).filter("malformed_reason is not null")
    want = sorted((r.line_no, r.malformed_reason) for r in parsed.collect())
    assert sorted((r.line_no, r.reason) for r in malformed_lines(lines).collect()) == want
    assert [n for n, _ in want] == [2, 3, 4, 5, 6, 12, 13]
    plan = malformed_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan


def test_only_code_and_payload_of_a_line_are_shuffled(spark):
    lines = spark.createDataFrame([(0, 1, "7:"), (0, 2, "10,5,2005-01-01")], "file_idx long, line_no long, line string")
    placed = position_lines(classify_lines(with_text(lines)), ["text"])
    assert [(r.kind, r.header_id, r.movie_id, r.ratings_before) for r in placed.orderBy("line_no").collect()] == [
        ("header", 7, 7, 0), ("rating", None, 7, 0)]
    window = next(x for x in placed._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Window [" in x)
    below = placed._jdf.queryExecution().optimizedPlan().toString().split(window)[1].split("\n")[1]
    assert "Project" in below and "header_id" not in below and " AS kind" not in below


def test_lines_of_few_files_are_scanned_within_bounds(spark, tmp_path):
    rows = [(f, n, "x") for f in range(9) for n in range(3)]
    spark.createDataFrame(rows, "file_idx long, line_no long, line string").write.parquet(f"{tmp_path}/lines")
    files = spark.createDataFrame([(4,), (6,)], "file_idx long")
    got = lines_of_stored_files(spark.read.parquet(f"{tmp_path}/lines"), files)
    assert sorted({r.file_idx for r in got.collect()}) == [4, 6] and got.count() == 6
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_idx,4)" in plan and "LessThanOrEqual(file_idx,6)" in plan
    assert lines_of_stored_files(got, files.limit(0)).count() == 0


def test_numbers_of_a_shape_are_a_date_only_if_the_calendar_has_it(spark):
    texts = ["2004-02-29", "2005-02-29", "0000-01-01", "2005-1-01", "2005-01-1 ", "2005-01-01\n", "2005-13-01", "9999-12-31"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", parse_date_strict(F.col("t")).cast("string").alias("d")).orderBy("i").collect()
    assert [r.d for r in got] == ["2004-02-29", None, "0000-01-01", None, None, None, None, "9999-12-31"]

"""The rating extract: block-structured rating files to flat, ordered, capped staging.

Staging rows are ``seq, movie_id, customer_id, rating, date``. ``seq`` numbers rating
lines 1, 2, ... over all files in ``file_idx`` order, lines in ``line_no`` order. The
cap keeps the first ``max_rows`` rating lines, a prefix and never a sample; header and
blank lines do not count. A rating line within the cap that does not split into
three fields with two integers, or a header within the cap whose id is not an
integer, fails the job; lines past the cap are never checked. On request, malformed
rating lines are set aside instead: they take no number and the run goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.lines import (KIND_HEADER, KIND_MALFORMED, KIND_RATING, classify_lines,
                                      set_malformed_aside, with_rating_fields, with_text)
from starmart.operators.positioning import (DEFAULT_CHUNK_LINES, first_lines, position_lines,
                                            seq_of)

# Default row cap of the extract: the first million rating lines.
DEFAULT_MAX_ROWS = 1_000_000

# What a malformed rating line does to the run.
FAIL, REJECT = "fail", "reject"


def classified_lines(lines: DataFrame) -> DataFrame:
    """Trimmed lines with ``kind`` and ``header_id`` (narrow, no shuffle)."""
    return classify_lines(with_text(lines))


def positioned_lines(lines: DataFrame, max_rows: int | None = None,
                     chunk_lines: int = DEFAULT_CHUNK_LINES, on_malformed: str = FAIL) -> DataFrame:
    """Header and rating lines with ``movie_id``, ``has_header``, ``ratings_before`` and
    the parsed rating fields.

    Only the trimmed text moves through the shuffle; the fields are split after it, in
    parallel over the chunks, and only for the lines that survive the cap. Where malformed
    lines are set aside, the fields are known before, and move instead of the text. With a
    cap, the files are read in order up to the line where it is reached.
    """
    def classified(some: DataFrame) -> DataFrame:
        rows = classified_lines(some)
        if on_malformed == REJECT:
            return set_malformed_aside(rows).filter(F.col("kind") != KIND_MALFORMED)
        return rows

    if on_malformed not in (FAIL, REJECT):
        raise ValueError(f"on_malformed is {FAIL!r} or {REJECT!r}, not {on_malformed!r}")
    if max_rows is not None:
        lines = first_lines(lines, max_rows, classified)
    if on_malformed == REJECT:
        return position_lines(classified(lines), ["customer_id", "rating", "date", "malformed_reason"],
                              chunk_lines, max_ratings=max_rows)
    return with_rating_fields(position_lines(classified(lines), ["text"], chunk_lines,
                                             max_ratings=max_rows))


def _within_cap(position: Column, max_rows: int | None) -> Column:
    return F.lit(True) if max_rows is None else position <= F.lit(max_rows)


def staging_from_positioned(pos: DataFrame, max_rows: int | None = DEFAULT_MAX_ROWS) -> DataFrame:
    """Staging rows from positioned lines, applying the cap and the line-format check."""
    seq = seq_of(pos)
    is_rating = F.col("kind") == KIND_RATING
    bad_header = (F.col("kind") == KIND_HEADER) & F.col("header_id").isNull()
    kept = ((is_rating & _within_cap(seq, max_rows))
            | (bad_header & _within_cap(F.col("ratings_before") + 1, max_rows)))
    message = F.concat(
        F.lit("malformed rating line within the row cap: file_idx="), F.col("file_idx").cast("string"),
        F.lit(" line_no="), F.col("line_no").cast("string"), F.lit(" reason="),
        F.coalesce(F.col("malformed_reason"), F.lit("header_not_integer")))
    # The always-true random factor makes the check non-deterministic, so the optimizer
    # never pushes a later filter below the cap or the file selection: the check only ever
    # sees the rows it is meant for. (A plain comparison of rand() with a constant would be
    # folded away, hence the product.)
    guard = (F.rand(0) * F.lit(0.0)) == F.lit(0.0)
    bad = (bad_header | F.col("malformed_reason").isNotNull()) & guard
    # The check is a filter, which no action can do without: a count fails like a full read.
    checked = pos.filter(kept).filter(
        F.when(bad, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
    return checked.select(seq.alias("seq"), "movie_id", "customer_id", "rating", "date")


def extract_ratings(lines: DataFrame, max_rows: int | None = DEFAULT_MAX_ROWS,
                    chunk_lines: int = DEFAULT_CHUNK_LINES, on_malformed: str = FAIL) -> DataFrame:
    """Flatten positioned rating-file lines into capped staging rows.

    ``lines`` has ``file_idx, line_no, line`` for the files to read (normally the bulk
    files of the manifest). ``max_rows=None`` turns the cap off. ``on_malformed="reject"``
    leaves malformed rating lines out; ``operators.lines.malformed_lines`` lists them.
    """
    return staging_from_positioned(positioned_lines(lines, max_rows, chunk_lines, on_malformed),
                                   max_rows)

"""Order-dependent parsing of block-structured files, run in parallel.

A rating line belongs to the movie of the nearest header above it in the same file,
and ``seq`` numbers rating lines across all files in list order. Both are running
states over line order. A window over a whole file would put the file in one task,
so the work is split in two levels:

1. Lines are cut into chunks of at most ``chunk_lines`` consecutive line numbers of
   one file. One shuffle groups each chunk; a window inside the chunk computes the
   last header so far and the running count of rating lines.
2. A per-chunk summary (last header, rating count) is far smaller than the lines. On
   it, the header carried in from earlier chunks of the same file and the number of
   rating lines in all earlier chunks of all files are computed, then joined back.

No task ever holds more than one chunk of lines, whatever the file sizes or skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir

from starmart.operators.lines import KIND_BLANK, KIND_HEADER, KIND_RATING

# Lines per chunk: bounds the rows one window task sorts.
DEFAULT_CHUNK_LINES = 1 << 16

# Buckets of the top level of the two-level prefix sum over files.
PREFIX_FANOUT = 4096


def exclusive_prefix_sum(df: DataFrame, order: list[str], value: str, out: str,
                         fanout: int = PREFIX_FANOUT) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows that come earlier in ``order``
    (the order columns together are unique; the first one is an integer).

    Two levels keep every window bounded: rows are cut into at most ``fanout + 1``
    contiguous buckets by the range of the first order column; sums run within each
    bucket, and a prefix over the bucket totals (at most ``fanout + 1`` rows, so one
    task handles it) gives each bucket's start. Meant for summaries (one row per file
    or chunk), not for raw rows.
    """
    first = order[0]
    rng = df.agg(F.struct(F.min(first).alias("lo"),
                          (F.floor((F.max(first) - F.min(first)) / fanout) + 1).alias("w"))
                 .alias("r")).select("r").scalar()
    bucketed = df.withColumn("_bucket", F.floor((F.col(first) - rng.getField("lo"))
                                                / rng.getField("w")))
    before = (Window.partitionBy("_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    bucketed = bucketed.withColumn("_in_bucket", F.coalesce(F.sum(value).over(before), F.lit(0)))
    totals = bucketed.groupBy("_bucket").agg(F.sum(value).alias("_bucket_total"))
    starts = totals.select(
        "_bucket",
        F.coalesce(F.sum("_bucket_total").over(
            Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_bucket_start"))
    # ``starts`` has at most fanout + 1 rows, so broadcasting it is bounded.
    return (bucketed.join(F.broadcast(starts), "_bucket")
            .withColumn(out, (F.col("_bucket_start") + F.col("_in_bucket")).cast("long"))
            .drop("_bucket", "_in_bucket", "_bucket_start"))


def _chunk_of(line_no: Column, chunk_lines: int) -> Column:
    """Chunk number of a line: integer division of its line number."""
    return ((line_no - F.pmod(line_no, F.lit(chunk_lines))) / F.lit(chunk_lines)).cast("long")


# Marks a header whose id is not an integer; outside the INT range of real ids.
_BAD_HEADER = -(1 << 40)


def chunk_summaries(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per chunk of a file: ``file_idx, _chunk, _n`` (rating lines), ``_carry`` (the last
    header of earlier chunks of the same file) and ``_offset`` (rating lines in all
    earlier chunks of all files).

    ``lines`` are non-blank classified lines with ``_chunk`` and ``_hdr_code``. The
    per-chunk aggregation runs partial before its shuffle, so only one small row per
    chunk and task moves. The summary, and then the per-chunk offsets computed from
    it, are written to the session's checkpoint folder, so the lines are scanned once
    here and the positioned plan just reads one small table.
    """
    is_rating = (F.col("kind") == KIND_RATING).cast("long")
    header_line = F.when(F.col("kind") == KIND_HEADER, F.col("line_no"))
    summary = _staged(lines.groupBy("file_idx", "_chunk")
                      .agg(F.sum(is_rating).alias("_n"),
                           F.max_by(F.col("_hdr_code"), header_line).alias("_last_hdr")),
                      "chunk-summary")
    earlier = (Window.partitionBy("file_idx").orderBy("_chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn("_carry", F.last("_last_hdr", ignorenulls=True).over(earlier))
    return _staged(exclusive_prefix_sum(summary, ["file_idx", "_chunk"], "_n", "_offset"),
                   "chunk-offsets")


def _staged(df: DataFrame, name: str) -> DataFrame:
    """Write a small intermediate table under the checkpoint folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def first_lines(lines: DataFrame, max_ratings: int, classify: Callable[[DataFrame], DataFrame],
                margin: float = 1.1) -> DataFrame:
    """``lines`` up to a place in ``(file_idx, line_no)`` order by which ``max_ratings`` rating
    lines have come, or all of them when there are fewer.

    Lines are counted per file from the ``file_idx`` column alone. The place is where slightly
    more lines than the cap have passed; if too many of them are no ratings, it moves on. Its
    two bounds are constants, so they reach the scan and skip the files and row groups after it.
    """
    counts = _staged(lines.groupBy("file_idx").agg(F.count(F.lit(1)).alias("_n")), "file-lines")
    starts = _staged(exclusive_prefix_sum(counts, ["file_idx"], "_n", "_before"), "file-starts")
    total = starts.agg(F.max(F.col("_before") + F.col("_n"))).first()[0] or 0
    wanted = int(max_ratings * margin) + 1
    while wanted < total:
        last = starts.filter(F.col("_before") < wanted).orderBy(F.desc("file_idx")).first()
        place = ((F.col("file_idx") < last.file_idx)
                 | ((F.col("file_idx") == last.file_idx) & (F.col("line_no") <= wanted - last._before)))
        head = lines.filter((F.col("file_idx") <= last.file_idx) & place)
        if classify(head).filter(F.col("kind") == KIND_RATING).count() >= max_ratings:
            return head
        wanted *= 2
    return lines


def position_lines(classified: DataFrame, payload: list[str],
                   chunk_lines: int = DEFAULT_CHUNK_LINES,
                   max_ratings: int | None = None) -> DataFrame:
    """Carry headers forward and count rating lines across files.

    ``classified`` has ``file_idx, line_no, kind, header_id`` (see
    :func:`starmart.operators.lines.classify_lines`) plus the ``payload`` columns.
    Blank lines are dropped. Returns the header and rating lines with the payload and:

    * ``movie_id``: the id of the nearest header above the line in the same file
      (null before a file's first header, and under a header whose id is not an integer),
    * ``has_header``: whether such a header exists,
    * ``ratings_before``: rating lines before this one, over all files in
      ``file_idx`` order and lines in ``line_no`` order; a rating line's ``seq`` is
      ``ratings_before + 1``.

    With ``max_ratings``, chunks that start at or after that many rating lines are
    dropped from the summary, and their lines before the shuffle.
    """
    hdr_code = F.when(F.col("kind") == KIND_HEADER,
                      F.coalesce(F.col("header_id").cast("long"), F.lit(_BAD_HEADER)))
    lines = (classified.filter(F.col("kind") != KIND_BLANK)
             .withColumn("_chunk", _chunk_of(F.col("line_no"), chunk_lines))
             .withColumn("_hdr_code", hdr_code))
    chunks = chunk_summaries(lines.select("file_idx", "line_no", "kind", "_chunk", "_hdr_code"),
                             chunk_lines)
    if max_ratings is not None:
        chunks = chunks.filter(F.col("_offset") < F.lit(max_ratings))
        # Drop the lines of chunks past the cap before they are shuffled: with a cap
        # of a million ratings only a few chunks of a large input move at all.
        lines = lines.join(chunks.select("file_idx", "_chunk"), ["file_idx", "_chunk"], "left_semi")

    # A line with a header code is a header, any other a rating: neither its kind nor its id moves.
    is_header = F.col("_hdr_code").isNotNull()
    is_rating = (~is_header).cast("long")
    in_chunk = (Window.partitionBy("file_idx", "_chunk").orderBy("line_no")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    windowed = (lines.select("file_idx", "line_no", "_chunk", "_hdr_code", *payload)
                .withColumn("_hdr", F.last("_hdr_code", ignorenulls=True).over(in_chunk))
                .withColumn("_rc", F.sum(is_rating).over(in_chunk)))
    joined = windowed.join(chunks.select("file_idx", "_chunk", "_carry", "_offset"),
                           ["file_idx", "_chunk"])
    code = F.coalesce(F.col("_hdr"), F.col("_carry"))
    return joined.select(
        "file_idx", "line_no",
        F.when(is_header, F.lit(KIND_HEADER)).otherwise(F.lit(KIND_RATING)).alias("kind"),
        F.when(F.col("_hdr_code") != F.lit(_BAD_HEADER), F.col("_hdr_code").cast("int")).alias("header_id"),
        *payload,
        F.when(code != F.lit(_BAD_HEADER), code.cast("int")).alias("movie_id"),
        code.isNotNull().alias("has_header"),
        (F.col("_offset") + F.col("_rc") - is_rating).cast("long").alias("ratings_before"))


def seq_of(positioned: DataFrame) -> Column:
    """``seq`` of a rating line: its 1-based position among all rating lines."""
    return (F.col("ratings_before") + 1).cast("long")


def number_in_order(lines: DataFrame, out: str, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Add ``out``: the 1-based position of each line among all lines ordered by
    ``(file_idx, line_no)``, without gaps; blank lines count like any other.

    Same two levels as :func:`position_lines`: a staged count per chunk and its
    prefix sum give each chunk's start; a row number inside the chunk does the rest.
    """
    chunked = lines.withColumn("_chunk", _chunk_of(F.col("line_no"), chunk_lines))
    counts = _staged(chunked.groupBy("file_idx", "_chunk").agg(F.count(F.lit(1)).alias("_n")),
                     "chunk-counts")
    starts = _staged(exclusive_prefix_sum(counts, ["file_idx", "_chunk"], "_n", "_start"),
                     "chunk-starts")
    w = Window.partitionBy("file_idx", "_chunk").orderBy("line_no")
    numbered = chunked.withColumn("_i", F.row_number().over(w))
    return (numbered.join(starts.select("file_idx", "_chunk", "_start"), ["file_idx", "_chunk"])
            .withColumn(out, (F.col("_start") + F.col("_i")).cast("long"))
            .drop("_chunk", "_i", "_start"))

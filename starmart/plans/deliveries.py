"""Repeated deliveries of delta files: checking them against what the sender states, and
choosing the content that counts.

A file's first delivery came with its ``rating_lines``; every later one has its own lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.constraints import FACT_KEY
from starmart.sources.tables import RawTables, files_of_kind

_DIGEST = "receipt_id bigint, actual_bytes bigint, actual_md5 string"


def delivered_lines(receipts: DataFrame, rating_lines: DataFrame, redelivered: DataFrame) -> DataFrame:
    """``receipt_id, line_no, line`` of every delivery, first ones included."""
    first = receipts.groupBy("file_idx").agg(F.min("receipt_id").alias("receipt_id"))
    return (rating_lines.join(first, "file_idx").select("receipt_id", "line_no", "line")
            .unionByName(redelivered.select("receipt_id", "line_no", "line")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and MD5 of each delivery from its lines, which come one delivery after the other
    and in order. Only one batch of lines is held at a time."""
    current, size, md5 = None, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"receipt_id": pa.array([current], pa.int64()),
                                           "actual_bytes": pa.array([size], pa.int64()),
                                           "actual_md5": [md5.hexdigest()]})

    for batch in batches:
        for receipt, line in zip(batch["receipt_id"].to_pylist(), batch["line"].to_pylist()):
            if receipt != current:
                if md5:
                    yield row()
                current, size, md5 = receipt, 0, hashlib.md5()
            content = line.encode("latin-1", "replace") + b"\n"
            size += len(content)
            md5.update(content)
    if md5:
        yield row()


def verify_deliveries(receipts: DataFrame, rating_lines: DataFrame, redelivered: DataFrame) -> DataFrame:
    """``receipt_id, file_idx, actual_bytes, actual_md5, intact, copy_of`` for every receipt.

    The content is the lines in Latin-1, each with its LF. ``intact``: the stated size and MD5
    agree with it, as far as they are stated. ``copy_of``: the earliest delivery of the file
    with the same content, when there is one before this.
    """
    lines = delivered_lines(receipts, rating_lines, redelivered)
    digests = (lines.repartition("receipt_id").sortWithinPartitions("receipt_id", "line_no")
               .select("receipt_id", "line").mapInArrow(_digests, _DIGEST))
    size = F.coalesce("actual_bytes", F.lit(0)).cast("long")
    md5 = F.coalesce("actual_md5", F.md5(F.lit("").cast("binary")))
    known = (receipts.join(digests, "receipt_id", "left")
             .withColumns({"actual_bytes": size, "actual_md5": md5}))
    intact = (F.coalesce(F.col("size_bytes") == F.col("actual_bytes"), F.lit(True))
              & F.coalesce(F.lower("md5") == F.col("actual_md5"), F.lit(True)))
    earliest = F.min("receipt_id").over(Window.partitionBy("file_idx", "actual_bytes", "actual_md5"))
    return (known.withColumns({"intact": intact, "_first": earliest})
            .select("receipt_id", "file_idx", "actual_bytes", "actual_md5", "intact",
                    F.when(F.col("_first") < F.col("receipt_id"), F.col("_first")).alias("copy_of")))


def restated_tables(tables: RawTables, verified: DataFrame, redelivered: DataFrame) -> RawTables:
    """The raw tables with each delta file's lines taken from its latest intact delivery.

    A file whose deliveries are all damaged has no lines; one without receipts keeps its own.
    Bulk files stay as they are. ``verified`` is a stored result of :func:`verify_deliveries`.
    """
    chosen = verified.groupBy("file_idx").agg(
        F.min("receipt_id").alias("_first"),
        F.max(F.when(F.col("intact"), F.col("receipt_id"))).alias("receipt_id"))
    later = chosen.filter(F.col("receipt_id") > F.col("_first"))
    replaced = chosen.filter(F.col("receipt_id").isNull() | (F.col("receipt_id") > F.col("_first")))
    delta = files_of_kind(tables.rating_files, "delta").select("file_idx")
    own = tables.rating_lines.join(replaced.join(delta, "file_idx", "left_semi").select("file_idx"),
                                   "file_idx", "left_anti")
    new = redelivered.join(later.select("receipt_id", "file_idx"), "receipt_id")
    lines = own.unionByName(new.select("file_idx", "line_no", "line"))
    return RawTables(tables.rating_files, lines, tables.title_lines)


def delivery_delays(files: DataFrame, receipts: DataFrame, verified: DataFrame) -> DataFrame:
    """``file_idx, first_intact, delay_days`` of every delta file: its earliest intact delivery and the
    calendar days from the first delivery to it. Both are null when no delivery is intact."""
    known = receipts.join(verified.select("receipt_id", "intact"), "receipt_id")
    day = F.to_date("received_at")
    per_file = known.groupBy("file_idx").agg(
        F.min_by(day, "receipt_id").alias("_first_day"),
        F.min(F.when(F.col("intact"), F.struct("receipt_id", day.alias("day")))).alias("_intact"))
    return (files_of_kind(files, "delta").select("file_idx").join(per_file, "file_idx", "left")
            .select("file_idx", F.col("_intact.receipt_id").alias("first_intact"),
                    F.datediff("_intact.day", "_first_day").alias("delay_days")))


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each fact key that differs between two stars: ``change`` (``added``, ``removed`` or
    ``changed``), ``old_rating`` and ``new_rating``."""
    sides = (f.select(*FACT_KEY, F.col("rating_value").alias(name))
             for f, name in ((old, "old_rating"), (new, "new_rating")))
    change = (F.when(F.col("old_rating").isNull(), "added").when(F.col("new_rating").isNull(), "removed")
              .otherwise("changed"))
    before, after = sides
    return (before.join(after, list(FACT_KEY), "full").filter(~F.col("old_rating").eqNullSafe(F.col("new_rating")))
            .select(*FACT_KEY, change.alias("change"), "old_rating", "new_rating"))


def apply_changes(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the old star's fact brought in line by :func:`fact_changes` alone. Applying the same
    changes again does nothing."""
    kept = fact.join(changes.select(*FACT_KEY), list(FACT_KEY), "left_anti").select(*FACT_KEY, "rating_value")
    return kept.unionByName(changes.filter(F.col("change") != "removed")
                            .select(*FACT_KEY, F.col("new_rating").alias("rating_value")))

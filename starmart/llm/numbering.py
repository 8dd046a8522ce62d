"""Gapless numbers within groups of any size, without a task that holds a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import fresh_name

# Buckets per group: a group of a billion rows is numbered in runs of about 250,000.
BUCKETS = 4096


def number_within(rows: DataFrame, group: str, order: list[str], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each value of ``group``.

    A group is dealt into hash buckets of the ``order`` columns. Rows are numbered inside
    their bucket and shifted by the sizes of the buckets before it. Rows that are equal in
    all ``order`` columns get neighbouring numbers in either order. ``rows`` is read twice,
    so pass a stored table. Null groups form one group.
    """
    bucket, place = fresh_name(rows, "_bucket"), fresh_name(rows, "_place")
    first_group, first_bucket, start = (fresh_name(rows, c) for c in ("_group", "_start_bucket", "_start"))
    dealt = rows.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(BUCKETS)).cast("int"))
    before = Window.partitionBy(first_group).orderBy(first_bucket).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(group).alias(first_group), F.col(bucket).alias(first_bucket))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(first_group, first_bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(start)))
    inside = Window.partitionBy(group, bucket).orderBy(*order)
    return (dealt.withColumn(place, F.row_number().over(inside) - 1)
            .join(starts, F.col(group).eqNullSafe(F.col(first_group))
                  & (F.col(bucket) == F.col(first_bucket)))
            .withColumn(out, (F.col(start) + F.col(place)).cast("long"))
            .drop(bucket, first_bucket, first_group, start, place))

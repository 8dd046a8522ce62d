"""Distinct customers of any period, from one small stored summary for each month.

A summary is a HyperLogLog sketch of the customers who rated in the month. Its size is fixed, and
sketches can be united, so a period of many months is answered without going back to the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 16,384 registers, 16 KB a month: a standard error of 0.8 %, so that the worst of thousands of
# periods still stays well within 5 %.
SKETCH_BITS = 14


def monthly_summaries(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """``month`` (year * 100 + month) and ``customers``, the sketch of who rated in it."""
    month = (F.col("year").cast("int") * 100 + F.col("month")).cast("int")
    return (fact.join(dates.select("date_key", month.alias("month")), "date_key")
            .groupBy("month").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def add_to_summaries(summaries: DataFrame, more: DataFrame) -> DataFrame:
    """Stored summaries brought up to date with those of further ratings. The summaries of months
    without new ratings stay as they are."""
    new = more.select("month", F.col("customers").alias("_new"))
    both = F.when(F.col("_new").isNull(), F.col("customers")).when(F.col("customers").isNull(), F.col("_new"))
    return (summaries.join(new, "month", "full")
            .select("month", both.otherwise(F.hll_union("customers", "_new")).alias("customers")))


def active_customers(summaries: DataFrame) -> DataFrame:
    """``from_month, to_month, active_customers`` of every period that starts and ends in a month with
    a summary. There is one summary a month, so the periods grow with the calendar alone."""
    months = summaries.agg(F.sort_array(F.collect_set("month")).alias("m")).scalar()
    starts = F.explode(F.filter("_months", lambda m: m <= F.col("month"))).alias("from_month")
    so_far = (Window.partitionBy("from_month").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (summaries.withColumn("_months", months).select(starts, "month", "customers")
            .select("from_month", F.col("month").alias("to_month"),
                    F.hll_union_agg("customers").over(so_far).alias("_all"))
            .select("from_month", "to_month", F.hll_sketch_estimate("_all").cast("double").alias("active_customers")))

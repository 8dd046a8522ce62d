"""Erasing customers from every stored version of the star, for good.

Requests are kept as a list beside the versions. Each version is rewritten without the requested
customers: its facts, customer dimension, rejected rows, and quarantined lines that begin with their
ids. Readers of a version see it before or after the change. Later merges leave these customers out.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sinks import fs, snapshot

REQUESTS = "_erased"


def _customer(table: DataFrame) -> Column | None:
    """Whose row it is: the customer column, or the number that a raw line begins with."""
    if "customer_id" in table.columns:
        return F.col("customer_id").cast("long")
    if "line" in table.columns:
        return F.regexp_extract("line", r"^[\s\u00A0]*([0-9]{1,18})(?![0-9:])", 1).try_cast("long")
    return None


def erased_customers(spark: SparkSession, root: str) -> DataFrame | None:
    """``customer_id`` of everyone who was erased from the star under ``root``; None if nobody was."""
    folders = [f"{root}/{REQUESTS}/{name}" for name in fs.list_dirs(spark, f"{root}/{REQUESTS}")]
    done = [f for f in folders if fs.exists(spark, f"{f}/_SUCCESS")]
    return spark.read.parquet(*done).distinct() if done else None


def _others(rows: DataFrame, customer: Column, erased: DataFrame, how: str = "left_anti") -> DataFrame:
    requested = erased.select(F.col("customer_id").cast("long").alias("_erased"))
    return rows.withColumn("_customer", customer).join(requested, F.col("_customer") == F.col("_erased"), how).drop("_customer")


def without_erased(spark: SparkSession, root: str, name: str, rows: DataFrame) -> DataFrame:
    """New rows for the star under ``root``, without those of erased customers."""
    erased, customer = erased_customers(spark, root), _customer(rows)
    return rows if erased is None or customer is None else _others(rows, customer, erased)


def erase_customers(spark: SparkSession, root: str, requests: DataFrame) -> list[tuple[str, bool]]:
    """Erase the customers of ``requests`` (``customer_id``) from all versions under ``root``.

    Returns the folders that held them, and whether each was deleted: those that this run did not make
    itself are left to whoever owns them, and no version refers to them any more. Erasing again, or
    erasing an unknown customer, changes no row. A null id stands for nobody.
    """
    requests.select(F.col("customer_id").cast("int")).dropna().distinct().write.parquet(
        f"{root}/{REQUESTS}/{uuid.uuid4().hex[:12]}")
    erased = erased_customers(spark, root)

    def change(name: str, rows: DataFrame) -> DataFrame | None:
        customer = _customer(rows)
        if customer is None or _others(rows, customer, erased, "left_semi").isEmpty():
            return None
        return _others(rows, customer, erased)

    held = snapshot.rewrite(spark, root, change)
    removed = snapshot.clean_up(spark, root, max(1, len(snapshot.published_versions(spark, root))))
    known = {folder for folder, _ in removed}
    return removed + [(folder, False) for folder in held if folder not in known]

"""Customers who gave nearly the same stars to the same movies: perhaps one person twice.

A customer's opinions (movie and star) are a set. Sets are compared by MinHash signatures: the
share of equal places in two signatures is near the sets' similarity. Signatures are cut into bands,
and only customers who agree in a whole band are compared, exactly, by their sets. Two sets with a
similarity of 0.8 miss each other in all bands once in about 1,600 pairs. Popular movies make no
large groups, since a band depends on all opinions of a customer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import stage
from starmart.session import new_run_dir

MIN_OPINIONS = 20
# Least similarity, in percent.
MIN_SIMILARITY = 80
BANDS, ROWS_PER_BAND = 40, 8
# Opinions hashed at once: 10 MB.
_OPINIONS_PER_STEP = 4096

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS_PER_BAND).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, BANDS * ROWS_PER_BAND).astype(np.uint64)


def signature_bands(opinions: np.ndarray) -> np.ndarray:
    """One number for each band of the MinHash signature of a set of whole numbers."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    mixed = opinions.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for k in range(0, len(mixed), _OPINIONS_PER_STEP):
        hashes = mixed[k:k + _OPINIONS_PER_STEP, None] * _FACTORS + _SHIFTS
        hashes ^= hashes >> np.uint64(32)
        least = np.minimum(least, (hashes * np.uint64(0xD6E8FEB86659FD93)).min(0))
    weights = _FACTORS[:ROWS_PER_BAND]
    return ((least.reshape(BANDS, ROWS_PER_BAND) ^ (least.reshape(BANDS, ROWS_PER_BAND) >> np.uint64(31)))
            * weights).sum(1, dtype=np.uint64).view(np.int64)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = batch["opinions"]
        for k in range(0, len(batch), 1000):
            part = sets.slice(k, 1000)
            bands = np.concatenate([signature_bands(s.values.to_numpy()) for s in part])
            yield pa.record_batch({
                "customer": np.repeat(batch["customer"].slice(k, 1000).to_numpy(), BANDS),
                "size": np.repeat(part.value_lengths().to_numpy(), BANDS),
                "band": np.tile(np.arange(BANDS, dtype=np.int32), len(part)), "hash": bands})


def duplicate_accounts(fact: DataFrame, min_opinions: int = MIN_OPINIONS, min_similarity: int = MIN_SIMILARITY
                       ) -> DataFrame:
    """``customer_a, customer_b, shared, similarity`` of pairs (a < b) with at least ``min_opinions``
    opinions each, ``min_similarity`` percent of which they share. Every reported pair is exact."""
    spark, run = fact.sparkSession, new_run_dir(fact.sparkSession, "accounts")
    opinion = F.col("movie_id").cast("long") * 8 + F.col("rating_value")
    # A customer's set is limited by the catalogue.
    sets = stage(spark, fact.groupBy(F.col("customer_id").alias("customer"))
                 .agg(F.array_sort(F.collect_set(opinion)).alias("opinions"))
                 .filter(F.size("opinions") >= min_opinions), f"{run}/sets")
    bands = stage(spark, sets.mapInArrow(_banded, "customer int, size int, band int, hash long"), f"{run}/bands")
    a, b = (bands.select("band", "hash", F.col("customer").alias(f"customer_{x}"), F.col("size").alias(f"size_{x}"))
            for x in "ab")
    least, most = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    pairs = stage(spark, a.join(b, ["band", "hash"])
                  .filter((F.col("customer_a") < F.col("customer_b")) & (least * 100 >= most * min_similarity))
                  .select("customer_a", "customer_b").distinct(), f"{run}/pairs")
    for x in "ab":
        pairs = pairs.join(sets.select(F.col("customer").alias(f"customer_{x}"), F.col("opinions").alias(f"of_{x}")),
                           f"customer_{x}")
    shared = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    either = F.size("of_a") + F.size("of_b") - F.col("shared")
    return (pairs.withColumn("shared", shared).withColumn("either", either)
            .filter(F.col("shared") * 100 >= F.col("either") * min_similarity)
            .select("customer_a", "customer_b", "shared", (F.col("shared") / F.col("either")).alias("similarity")))

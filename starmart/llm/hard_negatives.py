"""Hard negatives for contrastive training, by exact integer scores in a residue number system.

A vector's components become integers, and the score of two vectors is their inner product.
For each anchor the best rows of its own label are its positives; for each positive, the best
rows of other labels whose score lies in a window below the positive's are its hard negatives.

Scores are products of matrices. Each is computed modulo a few small primes, where float32
multiplies without rounding, and the signed score is put together from its remainders (Chinese
remainder theorem, digit by digit). The result is exact, whatever the order of the sums.

Anchors go out in groups of bounded size, and every task compares its rows with a group in
blocks, keeping only the best few of each anchor. A group costs two passes over the rows: one
for the positives, one for the negatives in their windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import staged

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score as a percentage of its positive's.
WINDOW = (50, 95)
# Numbers of a group of anchors: 128 MB in a Python process with its remainders.
GROUP_NUMBERS = 1 << 23
# Anchors and rows multiplied at once: 16 MB of scores.
ANCHORS_PER_BLOCK = 1024
ROWS_PER_BLOCK = 2048
# Sums of products stay below this, where float32 still holds every integer.
_EXACT = 1 << 23
# Larger scores would not survive the window's percentages in a long.
_MAX_SCORE = 1 << 56


def choose_primes(dims: int, max_score: int) -> list[int]:
    """The largest primes whose remainders multiply exactly over ``dims`` components, as many as
    tell all scores up to ``max_score`` apart."""
    top = 2 * math.isqrt(_EXACT // max(dims, 1)) + 1
    candidates = (n for n in range(min(top, 1021), 2, -1)
                  if all(n % k for k in range(2, math.isqrt(n) + 1)))
    primes: list[int] = []
    while len(primes) < 2 or math.prod(primes) <= 4 * max_score:
        prime = next(candidates, None)
        if prime is None:
            raise ValueError(f"vectors of {dims} components are too long for exact scores")
        primes.append(prime)
    return primes


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of float32 integers, between about ``-prime / 2`` and ``prime / 2``."""
    return x - np.rint(x * np.float32(1 / prime)) * np.float32(prime)


class Residues:
    """Integer vectors (rows of a float64 matrix) as remainders modulo each prime."""

    def __init__(self, vectors: np.ndarray, primes: list[int]):
        self.primes, self.kind = primes, np.float64 if math.prod(primes) < 1 << 53 else np.int64
        self.parts = [_centred(np.remainder(vectors, p).astype(np.float32), p) for p in primes]

    def block(self, first: int, last: int) -> Residues:
        part = object.__new__(Residues)
        part.primes, part.kind = self.primes, self.kind
        part.parts = [x[first:last] for x in self.parts]
        return part

    def scores(self, other: Residues) -> np.ndarray:
        """Exact inner products with the rows of ``other``: float64 while it is exact, else int64."""
        digits: list[np.ndarray] = []
        total, weight = None, 1
        for k, prime in enumerate(self.primes):
            digit = _centred(self.parts[k] @ other.parts[k].T, prime)
            if digits:
                # Take away what the digits so far stand for, then divide by their weight.
                known = digits[-1]
                for earlier, base in zip(digits[-2::-1], self.primes[k - 2::-1]):
                    known = _centred(known, prime) * np.float32(base % prime) + earlier
                digit = _centred(_centred(digit - known, prime) * np.float32(pow(weight, -1, prime)), prime)
            digits.append(digit)
            part = digit.astype(self.kind)
            total = part if total is None else total + part * self.kind(weight)
            weight *= prime
        return total


class Best:
    """The best ``k`` rows of each anchor within a window of scores, over all blocks seen."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int, kind: type):
        self.low, self.high, self.k = low.astype(kind), high.astype(kind), k
        self.anchors = np.zeros(0, np.int64)
        self.scores, self.ids = np.zeros(0, kind), np.zeros(0, np.int64)

    def add(self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Offer the rows ``ids`` to the anchors from number ``first`` on."""
        part = slice(first, first + len(scores))
        here = allowed & (scores >= self.low[part, None]) & (scores <= self.high[part, None])
        if len(ids) > self.k and np.count_nonzero(here) > 8 * self.k * len(scores):
            # Far too many: only those from the k-th best of this block on can matter.
            least = np.partition(np.where(here, scores, self.low[part, None]), -self.k, axis=1)
            here &= scores >= least[:, -self.k, None]
        row, col = np.nonzero(here)
        if len(row):
            self._merge(row + first, scores[row, col], ids[col])

    def _merge(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.zeros(len(self.low), bool)
        touched[anchors] = True
        old = touched[self.anchors]
        anchors = np.concatenate([self.anchors[old], anchors])
        scores = np.concatenate([self.scores[old], scores])
        ids = np.concatenate([self.ids[old], ids])
        order = np.lexsort((ids, -scores, anchors))
        anchors, scores, ids = anchors[order], scores[order], ids[order]
        place = np.arange(len(anchors)) - np.searchsorted(anchors, anchors)
        last = place == self.k - 1
        self.low[anchors[last]] = scores[last]
        keep = place < self.k
        self.anchors = np.concatenate([self.anchors[~old], anchors[keep]])
        self.scores = np.concatenate([self.scores[~old], scores[keep]])
        self.ids = np.concatenate([self.ids[~old], ids[keep]])


def _matrix(vectors: pa.ListArray, dims: int, scale: int) -> np.ndarray:
    """Integer vectors as rows of ``dims`` columns; missing components at the end are 0."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes == dims).all():
        return flat.reshape(-1, dims)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = flat
    return out


def _search(rows: DataFrame, group: Broadcast, dims: int, primes: list[int], scale: int, k: int,
            same_label: bool) -> DataFrame:
    """Each task's best rows for every window of the group's anchors: ``anchor, slot, score, id``."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, low, high = group.value
        anchors = Residues(vectors, primes)
        found = [Best(low[:, s], high[:, s], k, anchors.kind) for s in range(low.shape[1])]
        for batch in batches:
            for at in range(0, len(batch), ROWS_PER_BLOCK):
                part = batch.slice(at, ROWS_PER_BLOCK)
                row_ids, row_labels = part["id"].to_numpy(), part["label"].to_numpy()
                body = Residues(_matrix(part["vector"], dims, scale), primes)
                for first in range(0, len(ids), ANCHORS_PER_BLOCK):
                    last = first + ANCHORS_PER_BLOCK
                    scores = anchors.block(first, last).scores(body)
                    allowed = labels[first:last, None] == row_labels
                    if same_label:
                        allowed &= ids[first:last, None] != row_ids
                    else:
                        allowed = ~allowed
                    for slot in found:
                        slot.add(first, scores, allowed, row_ids)
        for number, slot in enumerate(found):
            if len(slot.ids):
                yield pa.record_batch({
                    "anchor": ids[slot.anchors], "slot": np.full(len(slot.ids), number, np.int32),
                    "score": slot.scores.astype(np.int64), "id": slot.ids})

    found = rows.mapInArrow(best, "anchor long, slot int, score long, id long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _squared(vector: Column, scale: int) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * scale), F.lit(2)))


def hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id",
                   vector: str = "embedding", label: str = "label", positives: int = POSITIVES,
                   negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW, scale: int = SCALE,
                   group_numbers: int = GROUP_NUMBERS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` says which rows are anchors. Higher scores come first, then smaller ids.
    A component ``x`` counts as ``floor(scale * x)``. Rows with a null id or label, a null vector
    or a null or non-finite component take no part. A shorter vector counts as if zeros
    followed. An id is never its own positive; other rows that repeat an id each count, but an
    anchor that repeats counts once, with its smallest label and vector. Vectors whose scores
    could exceed 2**56 raise ``ValueError``.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = staged(vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite)
                  .select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    most = rows.agg(F.max(F.size("vector")), F.max(_squared(F.col("vector"), scale)),
                    F.count_if("is_anchor")).first()
    dims, norm, n_anchors = most[0] or 1, most[1] or 0.0, most[2]
    if norm >= _MAX_SCORE:
        raise ValueError("the vectors' components are too large for exact scores")
    dims = max(dims, 1)
    primes = choose_primes(dims, math.ceil(norm) + 1)
    groups = max(1, math.ceil(n_anchors * dims / group_numbers))
    anchors = staged(rows.filter("is_anchor").groupBy("id")
                     .agg(F.min(F.struct("label", "vector")).alias("a"))
                     .select("id", "a.*", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part")), "anchors")
    context, body, found = vectors.sparkSession.sparkContext, rows.select("id", "label", "vector"), []
    for number in range(groups):
        table = anchors.filter(F.col("part") == number).drop("part").toArrow().combine_chunks()
        ids, labels = (table[c].to_numpy() for c in ("id", "label"))
        matrix = (_matrix(table["vector"].combine_chunks(), dims, scale) if len(ids)
                  else np.zeros((0, dims)))
        everything = np.full((len(ids), 1), _MAX_SCORE)
        group = context.broadcast((ids, labels, matrix, -everything, everything))
        near = staged(_search(body, group, dims, primes, scale, positives, same_label=True), "positives")
        # The window of each anchor's n-th positive; none where it has fewer.
        got = near.select("anchor", "rank", "score").toArrow()
        at = {anchor: i for i, anchor in enumerate(ids.tolist())}
        places = np.array([at[a] for a in got["anchor"].to_pylist()], np.int64)
        slots, scores = got["rank"].to_numpy() - 1, got["score"].to_numpy()
        low, high = (np.full((len(ids), positives), x, np.int64) for x in (1, 0))
        low[places, slots] = -(-scores * window[0] // 100)
        high[places, slots] = scores * window[1] // 100
        group = context.broadcast((ids, labels, matrix, low, high))
        far = _search(body, group, dims, primes, scale, negatives, same_label=False)
        pairs = near.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        found.append(staged(far.join(pairs, ["anchor", "slot"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
            F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")),
            "negatives"))
    return reduce(DataFrame.unionByName, found)

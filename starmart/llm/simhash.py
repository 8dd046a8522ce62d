"""Near-duplicate documents by SimHash fingerprints in a Gray-order hierarchical index.

A fingerprint bit is set when more than half of the document's shingle hashes have it set.

Fingerprints at most ``d`` bits apart agree in two of any ``d + 2`` segments. The index therefore
keeps one Gray order for each pair of segments, with these leading: fingerprints that share their
leading bits form a run of the order, and every close pair shares a run in at least one order. Runs
are dealt to tasks, and each is searched as a tree that drops whole groups of fingerprints (see
``gray_index``).

Only distinct fingerprints are compared, so copies cost nothing, and no fingerprint has more than
``64 + 64 * 63 / 2`` others within two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.gray_index import close_pairs
from starmart.llm.tables import fresh_name, staged, text_bytes

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
TEXTS_PER_STEP = 128
# Shingles whose bits are added up at once.
SHINGLES_PER_SUM = 1 << 15


def shingle_hashes(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every shingle; a shorter text is one shingle, a text without words has none."""
    words = text.lower().split()
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)] if words else []
    digest = xxhash.xxh64_intdigest
    return np.array([digest(s, HASH_SEED) for s in shingles], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The number whose bits are set in more than half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), SHINGLES_PER_SUM):
        raw = hashes[k:k + SHINGLES_PER_SUM].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(raw, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of SimHash fingerprints (long, the unsigned bits); no words give 0."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(texts), TEXTS_PER_STEP):
            out += [majority_bits(shingle_hashes(body, shingle_words))
                    for body in texts.slice(k, TEXTS_PER_STEP).to_pylist()]
        return pa.array(out, pa.int64())

    return prints(text_bytes(text))


def gray_rank(code: Column) -> Column:
    """Position of a 64-bit code in Gray order (long, the unsigned bits)."""
    shifts = F.array(*map(F.lit, (1, 2, 4, 8, 16, 32)))
    return F.aggregate(shifts, code, lambda rank, shift: rank.bitwiseXOR(
        F.call_function("shiftrightunsigned", rank, shift)))


def _orders(max_bits: int) -> list[tuple[list[tuple[int, int]], int]]:
    """The bit orders of the index: for each pair of ``max_bits + 2`` segments, all segments
    (lowest bit, width) with the pair first, and how many bits the pair has."""
    cuts = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    segments = [(low, high - low) for low, high in zip(cuts, cuts[1:])]
    return [([*pair, *(s for s in segments if s not in pair)], sum(width for _, width in pair))
            for pair in combinations(segments, 2)]


def _reordered(code: Column, segments: list[tuple[int, int]]) -> Column:
    """The code with its segments in another order, the first at the top."""
    out, top = F.lit(0).cast("long"), 64
    for low, width in segments:
        top -= width
        part = F.shiftrightunsigned(F.shiftleft(code, 64 - low - width), 64 - width)
        out = out.bitwiseOR(F.shiftleft(part, top))
    return out


def _linked(max_bits: int):
    """Close pairs of the runs of equal ``run`` in rows sorted by it and by Gray rank."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_run, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held_run = np.concatenate([held_run, batch["run"].to_numpy()])
                held = np.concatenate([held, batch["code"].to_numpy()])
            starts = np.flatnonzero(np.diff(held_run, prepend=held_run[:1] ^ 1))
            # The last run may go on in the next batch.
            end = len(held) if batch is None or not len(starts) else starts[-1]
            starts = starts[starts < end]
            # A run with a single fingerprint is pruned at once.
            sizes = np.diff(starts, append=end)
            codes = held[:end][np.repeat(sizes > 1, sizes)].view(np.uint64)
            sizes = sizes[sizes > 1]
            if len(codes):
                for a, b in close_pairs(codes, sizes.cumsum() - sizes, max_bits):
                    yield pa.record_batch({"a": codes[a].view(np.int64), "b": codes[b].view(np.int64)})
            held_run, held = held_run[end:], held[end:]
    return links


def link(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a, b``: all pairs of fingerprints within ``max_bits`` (at most 6). ``prints``: distinct
    fingerprints in a stored column ``code``."""
    if not 0 <= max_bits <= 6:
        raise ValueError("max_bits must be from 0 to 6")
    visits = []
    for number, (segments, lead) in enumerate(_orders(max_bits)):
        rank = gray_rank(_reordered(F.col("code"), segments))
        # Runs of different orders must not meet: their number takes the place of bits below the lead.
        run = F.shiftleft(F.shiftrightunsigned(rank, 64 - lead), 5).bitwiseOR(F.lit(number))
        visits.append(F.struct(run.alias("run"), rank.alias("rank")))
    return (prints.select("code", F.explode(F.array(*visits)).alias("at")).select("code", "at.*")
            .repartition("run").sortWithinPartitions("run", "rank").select("run", "code")
            .mapInArrow(_linked(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id`` (long), ``fingerprint`` (long) and ``component_id`` of every row: the smallest
    id among the documents reachable over links of at most ``max_bits`` differing bits.

    Equal fingerprints are linked, those of texts without words (null, empty, white space)
    included. Null ids count as larger than any id.
    """
    rows = staged(docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                              fingerprint(text, shingle_words).alias("fingerprint")), "prints")
    codes = staged(rows.groupBy(F.col("fingerprint").alias("code"))
                   .agg(F.min("doc_id").alias("first")), "codes")
    linked = connected_components(link(codes.select("code"), max_bits))
    home = F.coalesce("component", "code")
    homes = codes.join(linked.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first", home.alias("home"))
    smallest = homes.groupBy("home").agg(F.min("first").alias("component_id"))
    of_code = staged(homes.join(smallest, "home")
                     .select(F.col("code").alias("fingerprint"), "component_id"), "classes")
    return rows.join(of_code, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without their near copies: of each component the one with the smallest
    id stays, with all its columns.

    Rows that repeat both id and text count as copies of each other; rows that share only an
    id stay together. Documents with a null id all stay.
    """
    found = staged(near_duplicates(docs, doc_id, text, shingle_words, max_bits), "near")
    stay = found.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    gone = staged(found.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
                  .join(stay, "doc_id", "left_anti").distinct(), "gone")
    kept = docs.join(gone.withColumnRenamed("doc_id", "_gone"),
                     F.col(doc_id).cast("long") == F.col("_gone"), "left_anti")
    repeated = stay.groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    own = fresh_name(docs, "_own")
    return (kept.withColumn(own, F.when(F.col(doc_id).isNull(), F.monotonically_increasing_id()))
            .dropDuplicates([doc_id, text, own]).drop(own))

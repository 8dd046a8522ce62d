"""Removal of lines that many documents share.

A line's key is the line without outer white space and with A-Z in lower case. Long enough
keys found in enough documents are boilerplate: their lines go from every document but the
one with the largest id among those that hold the key.

The distinct keys are counted as 128-bit hashes and dealt by hash into shards of bounded size.
Each shard becomes a minimal perfect hash that indexes compact arrays of fingerprints, counts and
keeping documents. Keys of a single document are left out, since no limit makes them boilerplate.
Every executor maps the shards from its disk, and documents look their lines up where they are:
no line is shuffled to meet its count, and the documents are read twice, however many lines they
share.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.mapped import MappedRows, numbers
from starmart.llm.perfect_hash import PerfectHash
from starmart.llm.tables import fresh_name, staged, text_bytes

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Keys per shard: 24 MB of arrays, built in one task.
SHARD_KEYS = 1 << 20
TEXTS_PER_STEP = 256

# Stands for a null document id.
_NO_ID = -(1 << 63)
_SPACE = b" \t\n\x0b\x0c\r"
_HASHES = "array<struct<high:long,low:long>>"
_SHARD = ("shard int, level_bits array<long>, words binary, before binary, fingerprints binary, "
          "counts binary, keepers binary")


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The key of a line, or None when it is shorter than ``min_chars`` code points."""
    key = line.strip(_SPACE).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return key


def _digests(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes as rows of two uint64."""
    raw = b"".join([xxhash.xxh3_128_digest(k) for k in keys])
    return np.frombuffer(raw, "<u8").reshape(-1, 2)


def _document_keys(text: Column, min_chars: int) -> Column:
    """Hashes of the distinct keys of a document."""
    pair = pa.struct([("high", pa.int64()), ("low", pa.int64())])

    @F.arrow_udf(_HASHES)
    def hashed(texts: pa.Array) -> pa.Array:
        keys, ends = [], [0]
        for k in range(0, len(texts), TEXTS_PER_STEP):
            for body in texts.slice(k, TEXTS_PER_STEP).to_pylist():
                own = {line_key(line, min_chars) for line in body.split(b"\n")} - {None}
                keys += [xxhash.xxh3_128_digest(key) for key in own]
                ends.append(len(keys))
        both = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
        values = pa.StructArray.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])],
                                            fields=list(pair))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return hashed(text)


def repeated_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keys in two or more documents: ``high, low, n_documents, keeper``."""
    keys = docs.select(F.col(doc_id).cast("long").alias("doc"),
                       F.explode(_document_keys(text_bytes(text), min_chars)).alias("key"))
    return (keys.groupBy("key.high", "key.low")
            .agg(F.count(F.lit(1)).alias("n_documents"), F.max("doc").alias("keeper"))
            .filter(F.col("n_documents") > 1))


def build_shards(lines: DataFrame, shards: int) -> DataFrame:
    """The perfect-hash shards of ``repeated_lines``, one row each; empty shards have none."""

    def build(table: pa.Table) -> pa.Table:
        cols = {c: table[c].combine_chunks() for c in table.column_names}
        keys = np.stack([cols["high"].to_numpy(), cols["low"].to_numpy()], 1).view(np.uint64)
        index = PerfectHash.build(keys)
        order = np.argsort(index.index(keys))
        keepers = cols["keeper"].fill_null(_NO_ID).to_numpy()
        return pa.table({
            "shard": cols["shard"][:1], "level_bits": pa.array([index.level_bits]),
            "words": [index.words.tobytes()], "before": [index.before.tobytes()],
            "fingerprints": [keys[order, 1].tobytes()],
            "counts": [cols["n_documents"].to_numpy()[order].tobytes()],
            "keepers": [keepers[order].tobytes()]})

    shard = F.pmod(F.col("high"), F.lit(shards)).cast("int")
    return lines.withColumn("shard", shard).groupBy("shard").applyInArrow(build, _SHARD)


class LineIndex:
    """All shards, ready to probe."""

    def __init__(self, table: MappedRows, shards: int):
        self.shards = shards
        self.parts = {
            row["shard"].as_py(): (
                PerfectHash(numbers(row["words"], "<u8"), row["level_bits"].as_py(),
                            numbers(row["before"], "<i8")),
                numbers(row["fingerprints"], "<u8"), numbers(row["counts"], "<i8"),
                numbers(row["keepers"], "<i8"))
            for row in table.rows()}

    def keepers(self, keys: np.ndarray, min_documents: int) -> tuple[np.ndarray, np.ndarray]:
        """Which keys (n x 2) are in ``min_documents`` documents, and the one that keeps each."""
        found, keepers = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        home = keys[:, 0].view(np.int64) % self.shards
        by_shard = np.argsort(home, kind="stable")
        for rows in np.split(by_shard, np.flatnonzero(np.diff(home[by_shard])) + 1):
            if home[rows[0]] not in self.parts:
                continue
            index, prints, counts, kept_by = self.parts[home[rows[0]]]
            at = index.index(keys[rows])
            real = (at >= 0) & (prints[at] == keys[rows, 1]) & (counts[at] >= min_documents)
            found[rows[real]] = True
            keepers[rows[real]] = kept_by[at[real]]
        return found, keepers


_indexes: dict[tuple[str, ...], LineIndex] = {}


def _index(table: MappedRows, shards: int) -> LineIndex:
    if table.names not in _indexes:
        _indexes.clear()
        _indexes[table.names] = LineIndex(table, shards)
    return _indexes[table.names]


def _drop_lines(doc: Column, text: Column, table: MappedRows, shards: int, min_chars: int,
                min_documents: int) -> Column:
    """The text without the lines that other documents keep."""
    out_type = pa.struct([("text", pa.string()), ("n_lines", pa.int64()),
                          ("n_dropped", pa.int64())])

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def dropped(ids: pa.Array, texts: pa.Array) -> pa.Array:
        index, kept, n_lines, n_dropped = _index(table, shards), [], [], []
        for k in range(0, len(texts), TEXTS_PER_STEP):
            lines, places, keys = [], [], []
            for row, body in enumerate(texts.slice(k, TEXTS_PER_STEP).to_pylist()):
                lines.append(body.split(b"\n"))
                for at, line in enumerate(lines[-1]):
                    key = line_key(line, min_chars)
                    if key is not None:
                        places.append((row, at))
                        keys.append(key)
            n_lines += map(len, lines)
            gone = [0] * len(lines)
            if keys:
                own = ids.slice(k, TEXTS_PER_STEP).fill_null(_NO_ID).to_numpy()
                found, keepers = index.keepers(_digests(keys), min_documents)
                for i in np.flatnonzero(found):
                    row, at = places[i]
                    if own[row] != keepers[i]:
                        lines[row][at] = None
                        gone[row] += 1
            n_dropped += gone
            kept += [b"\n".join([x for x in own_lines if x is not None]) if n else
                     b"\n".join(own_lines) for own_lines, n in zip(lines, gone)]
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
             pa.array(n_dropped, pa.int64())], fields=list(out_type))

    return dropped(doc, text)


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                      shard_keys: int = SHARD_KEYS, counts: str | None = None) -> DataFrame:
    """The documents without the lines that the rule above removes; other columns stay.

    ``counts`` names a struct column to add, with ``n_lines`` (before dropping) and
    ``n_dropped``. A null text counts as one empty line; it stays null. A document that loses
    all lines keeps an empty text. Rows that share an id all keep what that id keeps; null
    ids are one id below all others. ``docs`` is read once to count the lines and once to drop
    them.
    """
    lines = staged(repeated_lines(docs, doc_id, text, min_chars), "repeated-lines")
    shards = max(1, math.ceil(lines.count() / shard_keys))
    table, step = MappedRows(build_shards(lines, shards), "line-index"), fresh_name(docs, "_step")
    out = (docs.withColumn(step, _drop_lines(F.col(doc_id).cast("long"), text_bytes(text), table,
                                             shards, min_chars, min_documents))
           .withColumn(text, F.when(F.col(text).isNotNull(), F.col(f"{step}.text"))))
    if counts:
        out = out.withColumn(counts, F.struct(f"{step}.n_lines", f"{step}.n_dropped"))
    return out.drop(step)

"""Packing tokenised documents into training sequences of bounded length.

Documents longer than a sequence are cut into pieces. What matters for the packing is only how
many pieces there are of each length, and there are at most ``capacity`` lengths, so the plan is
made on these counts, whatever the number of documents:

1. Of pieces above a third of the capacity at most two fit together. The largest is matched
   with the largest partner that still fits, until all are placed.
2. Smaller pieces, longest first, each go where the least room remains that still fits them,
   and into a new sequence when none does.

Equal lengths and equally filled sequences are handled together, as runs. A piece finds its
place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.numbering import number_within
from starmart.llm.tables import staged, text_bytes
from starmart.llm.token_counts import load_tokenizer

CAPACITY = 4096
END_ID = 1
TEXTS_PER_STEP = 128
# Words whose ids a Python process remembers: about 150 MB.
WORDS_KEPT = 600_000
# Unknown words handed to the tokenizer together.
WORDS_PER_CALL = 2000


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space and never joins words across it.

    A text's ids are then those of its words in order, so each word is encoded once and
    remembered. Unknown words are encoded together, kept apart by a special token.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}
        self.special = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.gap, self.gap_id = next(iter(self.special.items()))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian uint32 ids of each text, given as UTF-8."""
        words = [None if any(s in t for s in self.special) else t.split() for t in texts]
        new = list({w for ws in words if ws for w in ws if w not in self.known})
        for k in range(0, len(new), WORDS_PER_CALL):
            self._learn(new[k:k + WORDS_PER_CALL])
        get = self.known.__getitem__
        ids = [self._whole(t) if ws is None else b"".join(map(get, ws))
               for t, ws in zip(texts, words)]
        if len(self.known) > WORDS_KEPT:  # frequent words came early and stay
            for w in new:
                del self.known[w]
        return ids

    def _whole(self, text: bytes) -> bytes:
        (encoded,) = self.tokenizer.encode_batch_fast([text.decode("utf-8", "replace")],
                                                      add_special_tokens=False)
        return np.array(encoded.ids, "<u4").tobytes()

    def _learn(self, words: list[bytes]) -> None:
        raw = self._whole(self.gap.join(words))
        gaps = np.flatnonzero(np.frombuffer(raw, "<u4") == self.gap_id)
        if len(gaps) != len(words) - 1:  # a word ran into the special token
            self.known.update((w, self._whole(w)) for w in words)
            return
        starts = np.concatenate(([0], gaps + 1)) * 4
        ends = np.concatenate((gaps * 4, [len(raw)]))
        self.known.update((w, raw[a:b]) for w, a, b in zip(words, starts.tolist(), ends.tolist()))


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(load_tokenizer(path))
    return _encoders[path]


def token_pieces(text: Column, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = True) -> Column:
    """Column of a document's pieces: ``start, length, ids_crc32, ids``.

    A document is its text's ids and then ``end_id``; null and empty texts have only that.
    Every piece but the last is ``capacity`` long. ``ids`` is null without ``with_ids``. The
    tokenizer must drop white space and work word by word.
    """
    kind = "array<struct<start:long,length:long,ids_crc32:long,ids:array<int>>>"
    step, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    @F.arrow_udf(kind)
    def cut(texts: pa.Array) -> pa.Array:
        encoder, starts, lengths, sums, ids, offsets = _encoder(tokenizer_path), [], [], [], [], [0]
        for k in range(0, len(texts), TEXTS_PER_STEP):
            for raw in encoder.encode(texts.slice(k, TEXTS_PER_STEP).to_pylist()):
                raw += end
                for at in range(0, len(raw), step):
                    piece = raw[at:at + step]
                    starts.append(at // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    if with_ids:
                        ids.append(piece)
                offsets.append(len(starts))
        if with_ids:
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), flat)
        else:
            lists = pa.nulls(len(starts), pa.list_(pa.int32()))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
             pa.array(sums, pa.int64()), lists], names=["start", "length", "ids_crc32", "ids"]))

    return cut(text_bytes(text))


class Plan:
    """Where the pieces of each length go: runs of (length, first number, first sequence,
    pieces per sequence, offset of the first)."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.placed: dict[int, int] = {}
        self.open: dict[int, list[tuple[int, int]]] = {}  # room -> runs of (first, how many)
        self.rooms: list[int] = []

    def _leave(self, first: int, count: int, room: int) -> None:
        if room and count:
            if room not in self.open:
                self.open[room] = []
                insort(self.rooms, room)
            self.open[room].append((first, count))

    def put(self, length: int, first: int, count: int, per_sequence: int, offset: int) -> None:
        """Put ``per_sequence`` pieces from ``offset`` on into each of ``count`` sequences."""
        number = self.placed.get(length, 0)
        self.runs.append((length, number, first, per_sequence, offset))
        self.placed[length] = number + count * per_sequence
        self._leave(first, count, self.capacity - offset - per_sequence * length)

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def best_fit(self, length: int, count: int) -> None:
        """Place ``count`` pieces one after the other where the least room fits them."""
        while count:
            at = bisect_left(self.rooms, length)
            if at < len(self.rooms):
                room = self.rooms[at]
                first, many = self.open[room].pop()
                if not self.open[room]:
                    del self.open[room], self.rooms[at]
            else:
                room, many = self.capacity, -(-count // (self.capacity // length))
                first = self.new(many)
            each = min(room // length, count)
            full = min(many, count // each)
            self._leave(first + full, many - full, room)
            self.put(length, first, full, each, self.capacity - room)
            count -= full * each


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Plan for ``counts`` pieces of each length."""
    plan = Plan(capacity)
    left = {n: c for n, c in counts.items() if 3 * n > capacity and c}
    large = sorted(left)
    while large:
        length = large[-1]
        at = bisect_left(large, capacity - length + 1) - 1
        if at < 0:  # no partner fits
            partner, count = None, left[length]
        else:
            partner = large[at]
            count = min(left[length], left[partner]) if partner != length else left[length] // 2
            if not count:  # a last piece whose only equal partner is itself
                partner, count = (large[at - 1], 1) if at else (None, 1)
        first = plan.new(count)
        if partner is None:
            plan.put(length, first, count, 1, 0)
        elif partner == length:
            plan.put(length, first, count, 2, 0)
        else:
            number = plan.placed.get(length, 0)
            plan.runs.append((length, number, first, 1, 0))
            plan.placed[length] = number + count
            plan.put(partner, first, count, 1, length)
        for used, n in ((length, count), (partner, count if partner is not None else 0)):
            if used is not None:
                left[used] -= n
                if not left[used]:
                    large.remove(used)
                    del left[used]
    for length in sorted((n for n, c in counts.items() if 3 * n <= capacity and c), reverse=True):
        plan.best_fit(length, counts[length])
    return plan


def _placed(length: Column, number: Column, plan: Plan) -> Column:
    """The sequence and offset of piece ``number`` of its length."""
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, k = lengths.to_numpy(), numbers.to_numpy()
        run = runs[np.searchsorted(keys, (n << 48) + k, side="right") - 1]
        row, column = np.divmod(k - run[:, 1], run[:, 3])
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + row), pa.array(run[:, 4] + column * n)],
                                          names=["sequence_id", "offset"])

    return place(length, number)


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece")
         ) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with a ``length`` of 1 to
    ``capacity``. Offsets are gapless from 0 within a sequence. What reaches the driver is one
    count for each length."""
    counts = {r.length: r.n for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    numbered = number_within(pieces, "length", list(order), "_number")
    at = _placed(F.col("length"), F.col("_number"), plan_packing(counts, capacity))
    return (numbered.withColumn("_at", at)
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` and, when asked for, the ``ids``."""
    found = token_pieces(F.col("text"), tokenizer_path, capacity, end_id, with_ids)
    pieces = staged(docs.select("doc_id", F.posexplode(found).alias("piece", "_p"))
                    .select("doc_id", "piece", "_p.start", "_p.length", "_p.ids_crc32",
                            *(["_p.ids"] if with_ids else [])), "pieces")
    return pack(pieces, capacity, ("doc_id", "piece", "ids_crc32"))


def training_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, input_ids, doc_ids``: the pieces of each sequence joined in order, from
    ``pack_documents(..., with_ids=True)``. A sequence holds at most ``capacity`` ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("input_ids"),
                    F.col("parts.doc_id").alias("doc_ids")))

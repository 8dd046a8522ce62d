"""Which tokens of two tokenizers end at the same places of a text.

Tokenizer A is a byte-level BPE (a ``tokenizers`` JSON file), B a piece model with byte fallback
(a ``sentencepiece`` model, which puts a space before the text; A gets one too). Both cut the same
bytes, so their tokens are compared by where they end. The common ends cut a text into groups of
A and B tokens that stand for the same bytes, and link the two tokens that end there.

The ends are merged in lockstep. Every document is a lane, or several if it is long, with a
pointer into A's ends and one into B's. One NumPy state vector advances the pointers of all lanes
at once: the smaller end moves on, equal ends make a cut and a link, and lanes that are finished
leave the vector.

How often a pair of tokens is linked is counted over all documents. Of two linked tokens the
shorter one ends the longer one, so the vocabularies alone limit how many pairs there can be (about
half a million for vocabularies of 50,000 and 32,000), however large the corpus is.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import text_bytes

# Text handled together; bounds the tokens held at once.
BYTES_PER_STEP = 1 << 20
# A longer text is encoded in parts of about this many characters.
PART_CHARS = 1 << 16
# Bytes of a lane: bounds the steps of the merge.
LANE_BYTES = 512

# The word pattern of byte-level BPE vocabularies without one of their own.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BREAK = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable Latin-1 characters
    for themselves, and the characters from U+0100 on for the other bytes, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Tokenizer A: plain ids of a text, and each id's bytes.

    A byte-level BPE whose ids follow the order of its merges is fully described by its ranks,
    and is encoded from them. Special tokens have no rank, so their strings are plain text.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, letters = spec["model"], _byte_letters()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items()
                 if token not in special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [model["vocab"]["".join(m)] for m in merges]
        if made != sorted(made) or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError(f"{path} is no byte-level BPE with ids in the order of its merges")
        self.encoding = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """Tokenizer B: ids of a text, and each id's bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.model = model = SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
                      else model.id_to_piece(i).replace("▁", " ").encode()
                      for i in range(model.get_piece_size())]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def _tokenizers(path_a: str, path_b: str) -> tuple:
    """Both tokenizers, the byte lengths of their tokens and the tokens' ids as text, each
    followed by a comma, a bar or a semicolon; once per Python process."""
    both = ByteTokens(path_a), PieceTokens(path_b)
    lengths = [np.array([len(b) for b in t.bytes], np.int64) for t in both]
    size = max(map(len, lengths))
    names = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(size)]
    return *both, *lengths, size, names


def _parts(text: str, part_chars: int = PART_CHARS) -> list[str]:
    """A long text in parts that both tokenizers treat as texts of their own. Neither joins a
    character to a space after it, so the text may be cut at a space, which each puts back."""
    parts, first = [], 0
    while len(text) - first > part_chars:
        space = _BREAK.search(text, first + part_chars)
        if not space:
            break
        parts.append(text[first:space.start()])
        first = space.end()
    return parts + [text[first:]]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, bounds: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both ascending arrays where their values agree. Each lane merges the values
    above one of the ascending ``bounds`` and up to the next."""
    a, b = (np.searchsorted(ends, bounds, "right") for ends in (ends_a, ends_b))
    a, last_a, b, last_b = a[:-1], a[1:], b[:-1], b[1:]
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    while True:
        running = (a < last_a) & (b < last_b)
        if not running.all():
            a, last_a, b, last_b = a[running], last_a[running], b[running], last_b[running]
        if not len(a):
            return np.flatnonzero(cut_a), np.flatnonzero(cut_b)
        at_a, at_b = ends_a[a], ends_b[b]
        equal = at_a == at_b
        cut_a[a[equal]] = True
        cut_b[b[equal]] = True
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)


@dataclass
class Aligned:
    """Alignment of one text: its number of A and B tokens, its groups as text, and its links."""

    n_a: int = 0
    n_b: int = 0
    groups: bytes = b""
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def _align_parts(parts: list[str], path_a: str, path_b: str) -> list[Aligned | None]:
    """Alignment of each part; None where the tokens do not spell the part out."""
    a, b, length_a, length_b, size, names = _tokenizers(path_a, path_b)
    ids_a = [np.array(x, np.int32) for x in a.encode(parts)]
    ids_b, spelled = [], []
    for part, ids in zip(parts, b.encode(parts)):
        spelled.append(b"".join(map(b.bytes.__getitem__, ids)) == b" " + part.encode())
        ids_b.append(np.array(ids, np.int32))
    if not all(spelled):
        ids_a, ids_b = ([x if ok else x[:0] for x, ok in zip(ids, spelled)] for ids in (ids_a, ids_b))
    n_a, n_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
    flat_a, flat_b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = length_a[flat_a].cumsum(), length_b[flat_b].cumsum()

    stops_a = np.concatenate(([0], n_a.cumsum()))
    ends = np.concatenate(([0], ends_a))[stops_a]
    lanes = np.unique(np.concatenate([ends, np.arange(0, ends[-1], LANE_BYTES)]))
    cut_a, cut_b = common_ends(ends_a, ends_b, lanes)

    # Each token's place when every group lists its A tokens and then its B tokens.
    sizes_a, sizes_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    place_a = np.arange(len(flat_a)) + np.repeat(cut_b + 1 - sizes_b, sizes_a)
    place_b = np.arange(len(flat_b)) + np.repeat(cut_a + 1, sizes_b)
    codes = np.empty(len(flat_a) + len(flat_b), np.int32)
    codes[place_a], codes[place_b] = flat_a, flat_b
    codes[place_a[cut_a]] += size
    codes[place_b[cut_b]] += 2 * size
    links = (flat_a[cut_a].astype(np.int64) << 32) + flat_b[cut_b]
    stops, link_stops = np.concatenate(([0], (n_a + n_b).cumsum())), np.searchsorted(cut_a, stops_a)
    get, found = names.__getitem__, []
    for i, ok in enumerate(spelled):
        groups = b"".join(map(get, codes[stops[i]:stops[i + 1]].tolist()))[:-1]
        found.append(Aligned(int(n_a[i]), int(n_b[i]), groups, links[link_stops[i]:link_stops[i + 1]]) if ok else None)
    return found


def _steps(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Runs of texts that have at most ``BYTES_PER_STEP`` together, or one longer text."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > BYTES_PER_STEP:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def align_texts(texts: list[bytes], path_a: str, path_b: str) -> list[Aligned]:
    """Align UTF-8 texts. A long one takes several steps, so that only its result grows with it."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        own = _parts(text.decode("utf-8", "replace")) if text else []
        parts += own
        owner += [i] * len(own)
    found: list[list[Aligned | None]] = [[] for _ in texts]
    for first, last in _steps([len(p) for p in parts]):
        for i, part in zip(owner[first:last], _align_parts(parts[first:last], path_a, path_b)):
            found[i].append(part)
    return [_joined(own) if own and None not in own else Aligned() for own in found]


def _joined(parts: list[Aligned]) -> Aligned:
    if len(parts) == 1:
        return parts[0]
    return Aligned(sum(p.n_a for p in parts), sum(p.n_b for p in parts), b";".join([p.groups for p in parts]),
                   np.concatenate([p.links for p in parts]))


def align(docs: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text"
          ) -> DataFrame:
    """One row for every document: ``doc_id, n_a, n_b, groups, links``.

    ``groups`` lists the ids of each group as ``a1,a2|b1;a3|b2,b3``; ``links`` has the pairs of ids
    that end together, in order, each as ``a * 2**32 + b``. A text has no tokens when it is null or
    empty, or when one of the tokenizers changes it, so that its tokens do not spell it out. Very
    long texts are encoded in parts, with the same result. Repeated rows each get their own row.
    Both files must exist on every executor.
    """
    kind = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                      ("groups", pa.string()), ("links", pa.list_(pa.int64()))])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in _steps(pc.binary_length(batch["body"]).to_pylist()):
                part = batch.slice(first, last - first)
                found = align_texts(part["body"].to_pylist(), path_a, path_b)
                offsets = np.cumsum([0, *(len(f.links) for f in found)])
                links = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                 pa.array(np.concatenate([f.links for f in found])))
                yield pa.record_batch([part["doc_id"], pa.array([f.n_a for f in found]),
                                       pa.array([f.n_b for f in found]),
                                       pa.array([f.groups for f in found], pa.string()), links], schema=kind)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_bytes(text).alias("body")).mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n, is_best``: how often each pair of tokens is linked in all documents, and whether
    no other A token is linked more often to its B token. ``aligned``: a stored result of ``align``."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    of_b = Window.partitionBy(F.col("link").bitwiseAND((1 << 32) - 1))
    return counts.withColumn("is_best", F.col("n") == F.max("n").over(of_b))


def link_scores(links: Column, counts: DataFrame) -> Column:
    """Column of ``n_best`` (links that are the best of their B token) and ``count_sum`` (the counts
    of all links) of each row's ``links``. The counts are sent to all executors; how many there can
    be is limited by the vocabularies."""
    table = counts.orderBy("link").toArrow()
    block: Broadcast = counts.sparkSession.sparkContext.broadcast(
        tuple(table[c].to_numpy() for c in ("link", "n", "is_best")))

    @F.arrow_udf("n_best long, count_sum long")
    def scored(rows: pa.Array) -> pa.Array:
        known, counted, is_best = block.value
        at = np.searchsorted(known, rows.flatten().to_numpy())
        ends = np.concatenate(([0], rows.value_lengths().to_numpy().cumsum()))
        sums = [np.concatenate(([0], x[at].cumsum(dtype=np.int64)))[ends] for x in (is_best, counted)]
        return pa.StructArray.from_arrays([pa.array(np.diff(s)) for s in sums], names=["n_best", "count_sum"])

    return scored(links)

"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

Every run of ``WINDOW_WORDS`` consecutive words of a benchmark item is a pattern; a shorter
item is one pattern. For patterns of one length, a shift table tells from the last two words
under the search window how far it can jump without missing a match. Where the jump is zero,
the suffix bucket of those two words, narrowed by a hash of the whole window, lists the few
patterns to compare as text. Clean text is thus looked at about every twelfth word.

The tables are arrays, built in blocks of bounded size by tasks and mapped by every executor.
A batch of documents is cut into stretches, and one window for each stretch moves on at every
step. Words are hashed once for all blocks, and no table is ever built twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.mapped import MappedRows, numbers
from starmart.llm.tables import text_bytes

WINDOW_WORDS = 13
# Benchmark text per block: about 700,000 patterns, built in one task.
BLOCK_BYTES = 4 << 20
# A document is contaminated when at least this share of its words lies in a passage.
CONTAMINATED_SHARE = 0.05
# Text searched together, and window starts per stretch of it.
STEP_BYTES = 4 << 20
STRETCH = 512

# Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57
                  else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)

_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("items", pa.list_(pa.string()))])
FOUND_TYPE = ("n_words long, n_hit long, spans array<struct<start:long,end:long>>, "
              "items array<string>")
_TABLE = ("length int, shift binary, keys binary, firsts binary, owner_ends binary, owners binary, "
          "text binary, word_starts binary, ids array<string>")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _slots(first: np.ndarray, last: np.ndarray, bits: int) -> np.ndarray:
    """Places of word pairs in a table of ``2 ** bits``."""
    return ((first * _MIX ^ last) * _MIX) >> np.uint64(64 - bits)


def _keys(hashes: np.ndarray, at: np.ndarray, length: int, slots: np.ndarray, bits: int) -> np.ndarray:
    """Sort keys of windows: the slot of their last two words, then a hash of all words."""
    total = np.zeros(len(at), np.uint64)
    for j in range(length):
        total = (total ^ hashes[at + j]) * _MIX
        total ^= total >> np.uint64(32)
    return slots << np.uint64(64 - bits) | total >> np.uint64(bits)


def build_table(items: list[tuple[str, list[bytes]]], length: int) -> dict:
    """The search table of all runs of ``length`` words in ``items``, given as (id, words)."""
    ids = sorted({item_id for item_id, _ in items})
    number = {item_id: i for i, item_id in enumerate(ids)}
    words, patterns = [], {}
    for item_id, own in items:
        for start in range(len(own) - length + 1):
            _, owners = patterns.setdefault(b" ".join(own[start:start + length]),
                                            (len(words) + start, set()))
            owners.add(number[item_id])
        words += own
    hashes, back = _hashes(words), min(2, length)
    firsts = np.array([first for first, _ in patterns.values()], np.int64)
    bits = max(8, (4 * len(firsts)).bit_length())
    shift = np.full(1 << bits, length - back + 1, np.uint8)
    for at in range(length - back + 1):
        slots = _slots(hashes[firsts + at], hashes[firsts + at + back - 1], bits)
        shift[slots] = np.minimum(shift[slots], length - back - at)
    keys = _keys(hashes, firsts, length, slots, bits)
    order = np.argsort(keys)
    owners = [sorted(own) for _, own in patterns.values()]
    owners = [owners[i] for i in order]
    return {"length": length, "shift": shift.tobytes(), "keys": keys[order].tobytes(),
            "firsts": firsts[order].tobytes(),
            "owner_ends": np.cumsum([len(own) for own in owners], dtype=np.int64).tobytes(),
            "owners": np.array([i for own in owners for i in own], np.int32).tobytes(),
            "text": b" ".join(words),
            "word_starts": np.cumsum([0] + [len(w) + 1 for w in words], dtype=np.int64).tobytes(),
            "ids": ids}


class PatternSearch:
    """Wu-Manber search for the patterns of one table."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.length, self.ids = row["length"].as_py(), row["ids"].values
        self.shift, self.keys = numbers(row["shift"], "u1"), numbers(row["keys"], "<u8")
        self.firsts, self.owners = numbers(row["firsts"], "<i8"), numbers(row["owners"], "<i4")
        self.owner_ends = numbers(row["owner_ends"], "<i8")
        self.text, self.word_starts = numbers(row["text"], "u1"), numbers(row["word_starts"], "<i8")
        self.bits = len(self.shift).bit_length() - 1

    def _possible(self, hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window starts where the shift is zero, and the slots of their last two words."""
        begins = np.concatenate([[0], ends[:-1]])
        stretches = np.maximum(-(-(ends - begins - self.length + 1) // STRETCH), 0)
        nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        at = np.repeat(begins, stretches) + nth * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(ends, stretches) - self.length + 1)
        back, found, slots_found = min(2, self.length), [at[:0]], [np.zeros(0, np.uint64)]
        while len(at):
            slots = _slots(hashes[at + self.length - back], hashes[at + self.length - 1], self.bits)
            jump = self.shift[slots]
            zero = jump == 0
            found.append(at[zero])
            slots_found.append(slots[zero])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(found), np.concatenate(slots_found)

    def search(self, words: list[bytes], hashes: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        """Every occurrence as (start, pattern). ``ends``: where each text ends in ``words``."""
        at, slots = self._possible(hashes, ends)
        keys = _keys(hashes, at, self.length, slots, self.bits)
        low = np.searchsorted(self.keys, keys)
        real = np.flatnonzero(self.keys[np.minimum(low, len(self.keys) - 1)] == keys)
        high = np.searchsorted(self.keys, keys[real], "right")
        for start, first, last in zip(at[real].tolist(), low[real].tolist(), high.tolist()):
            window = b" ".join(words[start:start + self.length])
            for pattern in range(first, last):
                word = self.firsts[pattern]
                begin, end = self.word_starts[word], self.word_starts[word + self.length] - 1
                if self.text[begin:end].tobytes() == window:
                    yield start, pattern

    def items(self, patterns: set[int]) -> set[str]:
        """Ids of the items that hold any of ``patterns``."""
        own = [self.owners[self.owner_ends[p - 1] if p else 0:self.owner_ends[p]] for p in patterns]
        return set(self.ids.take(pa.array(np.unique(np.concatenate(own)))).to_pylist())


def find_passages(texts: list[bytes], searches: list[PatternSearch]) -> list[tuple]:
    """For each text: its words, those in passages, the passages' merged spans, and the items."""
    words, ends = [], []
    for text in texts:
        words += words_of(text)
        ends.append(len(words))
    hashes, ends = _hashes(words), np.array(ends, np.int64)
    spans, items = [[] for _ in texts], [set() for _ in texts]
    for search in searches:
        patterns: dict[int, set[int]] = {}
        hits = list(search.search(words, hashes, ends))
        homes = np.searchsorted(ends, [start for start, _ in hits], "right").tolist()
        for home, (start, pattern) in zip(homes, hits):
            spans[home].append((start, start + search.length))
            patterns.setdefault(home, set()).add(pattern)
        for home, own in patterns.items():
            items[home] |= search.items(own)
    out = []
    for begin, end, own, ids in zip([0, *ends[:-1].tolist()], ends.tolist(), spans, items):
        merged: list[dict[str, int]] = []
        for a, b in sorted(own):
            if merged and a - begin <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], b - begin)
            else:
                merged.append({"start": a - begin, "end": b - begin})
        out.append((end - begin, sum(s["end"] - s["start"] for s in merged), merged, sorted(ids)))
    return out


_searches: dict[tuple[str, ...], list[PatternSearch]] = {}


def _searches_of(table: MappedRows) -> list[PatternSearch]:
    if table.names not in _searches:
        _searches.clear()
        _searches[table.names] = [PatternSearch(row) for row in table.rows()]
    return _searches[table.names]


def _steps(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in runs of about ``STEP_BYTES``."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1])
        if size >= STEP_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def passages(text: Column, benchmark: DataFrame, item_id: str = "item_id",
             item_text: str = "text", window_words: int = WINDOW_WORDS,
             block_bytes: int = BLOCK_BYTES) -> Column:
    """Column of what ``text`` shares with the benchmark.

    A struct of ``n_words`` and ``n_hit`` (words in any occurrence of a pattern), ``spans``
    (word positions, end exclusive, merged) and ``items`` (ids as strings, sorted, once each).
    Null and empty texts have no words and share nothing; neither do items without words. Items
    that repeat an id count as one. The benchmark is read when this is called.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                             text_bytes(F.col(item_text)).alias("body"))
    size = items.agg(F.sum(F.octet_length("body") + 1)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    schema = pa.schema([("length", pa.int32())] + [(c.split()[0], pa.binary()) for c in _TABLE.split(", ")[1:-1]]
                       + [("ids", pa.list_(pa.string()))])

    def build(block: pa.Table) -> pa.Table:
        by_length: dict[int, list] = {}
        for row in zip(block["id"].to_pylist(), map(words_of, block["body"].to_pylist())):
            by_length.setdefault(min(window_words, len(row[1])), []).append(row)
        return pa.Table.from_pylist([build_table(own, n) for n, own in by_length.items() if n], schema)

    table = MappedRows(items.distinct().groupBy(F.pmod(F.xxhash64("body", "id"), F.lit(blocks)).alias("block"))
                       .applyInArrow(build, _TABLE), "benchmark-tables")

    @F.arrow_udf(FOUND_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        searches = _searches_of(table)
        rows = [row for run in _steps(texts) for row in find_passages(run, searches)]
        columns = zip(*rows) if rows else [[]] * len(_FOUND)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)],
                                          fields=list(_FOUND))

    return found(text_bytes(text))


def is_contaminated(shared: Column, share: float = CONTAMINATED_SHARE) -> Column:
    """Whether passages cover at least ``share`` of the words (never without a hit)."""
    return (shared["n_hit"] > 0) & (shared["n_hit"] * round(1 / share) >= shared["n_words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return docs.filter(~is_contaminated(passages(F.col(text), benchmark)))

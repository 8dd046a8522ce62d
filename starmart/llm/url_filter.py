"""URL verdicts from a table of rules held as memory-mapped sorted digest arrays.

A rule is a host followed by the start of a path, such as ``example.org/es/``. It fits its host
and all subdomains, for paths that start with the rule's. Tasks sort the rules' 64-bit XXH64
digests into shards, which every executor fetches once and maps into memory, so its Python
processes share the pages and a list may hold many millions of rules. A second array of the same
kind says how long the paths of each host's rules are. A URL's host endings are looked up there,
and then the rules that it could have, all of a step together by binary search. The stored rule
text confirms each hit, so equal digests of different rules do no harm.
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
from starmart.llm.tables import staged

URLS_PER_STEP = 2048
# Entries that one task sorts.
SHARD_ENTRIES = 1 << 19
_SHARD = "kind string, shard int, digests binary, numbers binary, ends binary, texts binary"


def _entries(rules: DataFrame) -> DataFrame:
    """``kind, digest, number, text``: each rule with its verdict behind it and the rule's length, and
    each host with the length of a path that one of its rules has."""
    listed = (rules.filter("rule is not null and verdict is not null")
              .groupBy("rule").agg(F.max("verdict").alias("verdict")))
    host = F.substring_index("rule", "/", 1)
    hosts = listed.select(host.alias("host"), (F.octet_length("rule") - F.octet_length(host)).alias("number"))
    return (listed.select(F.lit("rule").alias("kind"), F.xxhash64("rule").alias("digest"),
                          F.octet_length("rule").cast("long").alias("number"),
                          F.concat("rule", "verdict").cast("binary").alias("text"))
            .unionByName(hosts.distinct().select(
                F.lit("host").alias("kind"), F.xxhash64("host").alias("digest"),
                F.col("number").cast("long"), F.col("host").cast("binary").alias("text"))))


def sorted_shard(entries: pa.Table) -> pa.Table:
    """The entries of one kind and shard as arrays in order of their digests, in one row."""
    entries = entries.take(np.argsort(entries["digest"].to_numpy(), kind="stable"))
    texts = entries["text"].to_pylist()
    return pa.table({
        "kind": entries["kind"][:1], "shard": entries["shard"][:1],
        "digests": [entries["digest"].to_numpy().astype("<i8").tobytes()],
        "numbers": [entries["number"].to_numpy().astype("<i8").tobytes()],
        "ends": [np.cumsum([0, *map(len, texts)], dtype="<i8").tobytes()], "texts": [b"".join(texts)]})


class DigestArray:
    """Sorted digests with a number and a text each, in shards by digest."""

    def __init__(self, rows: list[dict[str, pa.Scalar]], shards: int):
        self.shards = shards
        self.parts = {r["shard"].as_py(): (*(numbers(r[c], "<i8") for c in ("digests", "numbers", "ends")),
                                           memoryview(r["texts"].as_buffer())) for r in rows}
        self.longest = max((int(np.diff(ends).max()) for _, _, ends, _ in self.parts.values()), default=0)

    def find(self, keys: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        """Place in ``keys``, number and text of every entry whose digest is that of a key."""
        digests = np.array([xxhash.xxh64_intdigest(k, 42) for k in keys], np.uint64).view(np.int64)
        home = digests % self.shards
        for shard, (known, values, ends, texts) in self.parts.items():
            asked = np.flatnonzero(home == shard)
            first = np.searchsorted(known, digests[asked])
            last = np.searchsorted(known, digests[asked], side="right")
            for i in np.flatnonzero(first < last):
                for at in range(first[i], last[i]):
                    yield int(asked[i]), int(values[at]), bytes(texts[ends[at]:ends[at + 1]])


class RuleList:
    """All rules, ready to judge URLs."""

    def __init__(self, rows: list[dict[str, pa.Scalar]], shards: int):
        self.rules, self.hosts = (DigestArray([r for r in rows if r["kind"].as_py() == kind], shards)
                                  for kind in ("rule", "host"))

    def _endings(self, host: bytes) -> Iterator[bytes]:
        """The host and the domains above it, as far as they are not longer than all listed hosts."""
        at = max(len(host) - self.hosts.longest, 0)
        if at:
            at = host.find(b".", at - 1) + 1
            if not at:
                return
        while at < len(host):
            yield host[at:]
            at = host.find(b".", at) + 1 or len(host)

    def match(self, urls: list[tuple[bytes, bytes]]) -> list[tuple[str, str] | None]:
        """The longest fitting rule and its verdict for each (host, path)."""
        rows, endings = [], []
        for row, (host, _) in enumerate(urls):
            for ending in self._endings(host):
                rows.append(row)
                endings.append(ending)
        asked, keys = [], []
        for i, length, host in self.hosts.find(endings):
            path = urls[rows[i]][1]
            if host == endings[i] and length <= len(path):
                asked.append((rows[i], len(host)))
                keys.append(host + path[:length])
        best: list = [None] * len(urls)
        for i, length, text in self.rules.find(keys):
            row, host = asked[i]
            if text[:length] == keys[i] and (best[row] is None or (length, host) > best[row][0]):
                best[row] = (length, host), text
        return [b and (b[1][:b[0][0]].decode(), b[1][b[0][0]:].decode()) for b in best]


_lists: dict[tuple[str, ...], RuleList] = {}


def _rule_list(table: MappedRows, shards: int) -> RuleList:
    if table.names not in _lists:
        _lists.clear()
        _lists[table.names] = RuleList(list(table.rows()), shards)
    return _lists[table.names]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = (),
               default: str = "allow", shard_entries: int = SHARD_ENTRIES) -> DataFrame:
    """``keep`` columns, then ``host, path, rule, verdict`` of every row.

    ``rules`` has the columns ``rule`` and ``verdict``; rows with a null in one of them are left out,
    and of a rule's different verdicts the last in the alphabet counts. The longest fitting rule
    decides; of two as long, the one with the longer host. A URL that no rule fits gets a null rule
    and the ``default`` verdict. Null URLs have an empty host and path; repeated rows are judged
    alike; a URL may have any length.
    """
    entries = staged(_entries(rules), "url-rule-entries")
    shards = max(1, math.ceil(entries.count() / shard_entries))
    table = MappedRows(entries.withColumn("shard", F.pmod("digest", F.lit(shards)).cast("int"))
                       .groupBy("kind", "shard").applyInArrow(sorted_shard, _SHARD), "url-rules")

    @F.arrow_udf("rule string, verdict string")
    def judged(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        listed, found = _rule_list(table, shards), []
        for k in range(0, len(hosts), URLS_PER_STEP):
            found += listed.match(list(zip(hosts.slice(k, URLS_PER_STEP).to_pylist(),
                                           paths.slice(k, URLS_PER_STEP).to_pylist())))
        return pa.StructArray.from_arrays(
            [pa.array([f and f[0] for f in found], pa.string()),
             pa.array([f[1] if f else default for f in found], pa.string())],
            names=["rule", "verdict"])

    host, path = host_and_path(F.col(url))
    return (pages.select(*keep, host.alias("host"), path.alias("path"))
            .withColumn("_found", judged(F.col("host").cast("binary"), F.col("path").cast("binary")))
            .select(*keep, "host", "path", "_found.rule", "_found.verdict"))

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa

from starmart.llm import jobs, url_filter


def _plain(url, rules):
    """Every rule against every URL."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules for h, p in [(r[:(r + "/").index("/")], r[(r + "/").index("/"):])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules[rule] if rule else "allow"


URLS = ["https://www.Example.ORG/es/1", "http://example.org", "http://example.org?x=/", "ftp://org/a#b",
        "https://a.example.org/en/123", "https://a.example.org/en/2", "http://x.com/de/", "http://com/de/1",
        "http://notexample.org/es/", "http://x.com/DE/", "no scheme", "", None, "://", "a://b://c.com/fr/x",
        "http://.org/", "http://é.org/é?é", "http://x.com:80/de/", "http://x.net/org/", "http://x.com/fr/\n"]


def _pages(spark, write_documents, urls):
    folder = write_documents([])
    spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)],
                          "page_id long, url string, host string, verdict string"
                          ).write.parquet(f"{folder}/pages.parquet")
    return folder


def test_job_equals_trying_every_rule(spark, write_documents):
    got = jobs.judge_page_urls(spark, _pages(spark, write_documents, URLS)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == \
        [(i, *_plain(u, jobs.URL_RULES)) for i, u in enumerate(URLS)]


def _judged(spark, urls, rules, **options):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = spark.createDataFrame(rules, "rule string, verdict string")
    got = url_filter.judge_urls(pages, rules, keep=("page_id",), **options).collect()
    return [(r.rule, r.verdict) for r in sorted(got, key=lambda r: r.page_id)]


def test_equal_digests_are_told_apart(monkeypatch):
    rules = [(b"a.com/", b"x"), (b"b.com/", b"y"), (b"c.com", b"x")]
    texts = [("rule", len(r), r + v) for r, v in rules] + [("host", len(r) - 5, r[:5]) for r, _ in rules]
    rows = []
    for kind in ("rule", "host"):
        own = [t for t in texts if t[0] == kind]
        rows += url_filter.sorted_shard(pa.table({
            "kind": [kind] * 3, "shard": [0] * 3, "digest": [7] * 3, "number": [t[1] for t in own],
            "text": [t[2] for t in own]})).to_batches()
    same = type("Same", (), {"xxh64_intdigest": lambda *_: 7})
    monkeypatch.setattr(url_filter, "xxhash", same)
    listed = url_filter.RuleList([{c: b[c][0] for c in b.schema.names} for b in rows], 1)
    assert listed.match([(b"b.com", b"/1"), (b"c.com", b""), (b"d.com", b"/")]) == \
        [("b.com/", "y"), ("c.com", "x"), None]


def test_a_million_rules_equal_trying_each(spark):
    def rule(i):
        host = "big.net" if i % 3 == 0 else f"{'www.' * (i % 2)}h{i % 200_000}.org"
        return f"{host}/{'d/' * (i % 5)}{i % 70_000}"

    n = 1_000_000
    rules = {rule(i): ("allow", "block")[len(rule(i)) % 2] for i in range(n)}
    urls = [f"http://{'x.' * (i % 2)}{rule(i * 62_501 % n)}{i % 4}" for i in range(16)]
    urls += ["http://big.net/", "http://other.org/1"]
    table = spark.createDataFrame(pd.DataFrame({"rule": list(rules), "verdict": list(rules.values())}))
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    got = url_filter.judge_urls(pages, table, keep=("page_id",), shard_entries=100_000).collect()
    want = []
    parts = [(r, *r.split("/", 1)) for r in rules]
    for url in urls:
        host, path = url[7:].split("/", 1)
        fits = [r for r, h, p in parts if path.startswith(p) and (host == h or host.endswith("." + h))]
        best = max(fits, key=len, default=None)
        want.append((best, rules.get(best, "allow")))
    assert [(r.rule, r.verdict) for r in sorted(got, key=lambda r: r.page_id)] == want
    assert sum(rule is not None for rule, _ in want) >= 16


def test_very_long_urls(spark):
    labels, path = "a." * 500_000, "/x" * 500_000
    rules = [("b.com/x", "block"), ("a.b.com/x/x/", "allow")]
    urls = [f"http://{labels}b.com{path}", f"http://{labels}c.com/", f"http://{'a' * 1_000_000}b.com/x",
            "http://b.com/" + "é" * 500_000]
    assert _judged(spark, urls, rules) == [("a.b.com/x/x/", "allow"), *[(None, "allow")] * 3]


def test_odd_rules(spark):
    rules = [("a.com/", "allow"), ("a.com/", "block"), ("a.com/", "allow"), (None, "block"), ("b.com/", None),
             ("", "block"), ("/x", "block")]
    assert _judged(spark, ["http://a.com/x", "http://b.com/x", "http:///x"], rules) == \
        [("a.com/", "block"), (None, "allow"), (None, "allow")]


def test_no_rules_and_no_pages(spark, write_documents):
    assert _judged(spark, ["http://a.b/"], [], default="block") == [(None, "block")]
    assert jobs.judge_page_urls(spark, _pages(spark, write_documents, [])).count() == 0

"""All personal data in these tests is made up."""

from __future__ import annotations

import hashlib
import random
import re

from starmart.llm import jobs, pii
from starmart.llm.tables import read_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _plain(text: str | None):
    spans = sorted((m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p) in enumerate(PLAIN.items())
                   for m in re.finditer(p, text or "") if _passes(k, m[0]))
    counts = [sum(s[1] == i for s in spans) for i in range(4)]
    return (*counts, hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest())


PARTS = ["a@b.cd", "@", ".", "x_y@", "host-1.example.com", " ", "4111 1111 1111 1111", "4111-1111", "1",
         "+1 (788) 555-2942", "+", "10.0.0.1", "256.1.1.1", "001.2.3.4", ".5.6", "é🙂", "\n", "-", "12345678901234",
         "+49 30 1234567", "(", ") ", "79927398713"]


def test_seeds_equal_the_plain_patterns(spark, write_documents, odd_rows):
    rng = random.Random(11)
    rows = odd_rows + [(100 + i, "".join(rng.choices(PARTS, k=rng.randint(1, 25)))) for i in range(800)]
    # The plain patterns take too long on these; what they find is plain to see.
    long = {5000: ("a" * 200_000 + "@", (0, 0, 0, 0)), 5001: ("1" * 200_000, (0, 0, 0, 0)),
            5002: ("1." * 50_000, (0, 12_500, 0, 0)), 5003: ("+1" + " " * 99_999, (0, 0, 0, 0)),
            5004: ("1 " * 50_000, (0, 0, 0, 0)), 5005: ("a@b" + ".c" * 50_000, (1, 0, 0, 0))}
    folder = write_documents(rows + [(i, text) for i, (text, _) in long.items()])
    got = jobs.find_document_personal_data(spark, folder).collect()
    assert sorted(tuple(r)[:6] for r in got if r.doc_id < 5000) == \
        sorted((i, *_plain(t)) for i, t in rows)
    assert {r.doc_id: tuple(r)[1:5] for r in got if r.doc_id >= 5000} == \
        {i: counts for i, (_, counts) in long.items()}


def test_contexts_reveal_identifiers_of_other_forms(spark, write_documents):
    rng = random.Random(12)
    rows = [(i, f"Some text {i}. Please call me at +1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)} soon")
            for i in range(40)]
    rows += [(100, "You can call me at 555-0199, thanks"), (101, "It was sold at auction lot 555-0177 today"),
             (102, "call me at 555-0199")]
    found = pii.find_personal_data(read_table(spark, write_documents(rows), "documents"))
    learned = {r.doc_id: [(s.kind, s.start, s.end) for s in r.learned] for r in found.collect()}
    assert learned.pop(100) == [("phone", 19, 27)] and learned.pop(102) == [("phone", 11, 19)]
    assert not any(learned.values()) and len(learned) == 41


def test_contexts_may_hold_other_matches(spark, write_documents):
    rng = random.Random(13)
    rows = [(i, f"Item {i}: {words} +1 (212) 555-{rng.randint(1000, 9999)} any time")
            for i, words in enumerate(["24/7 hotline", "phone 2:", "7 8b"] * 20)]
    rows += [(100, "24/7 hotline 555-0199"), (101, "My phone 2: 555-0198"), (102, "At 7 8b 555-0197"),
             (103, "hotline 555-0196")]
    found = pii.find_personal_data(read_table(spark, write_documents(rows), "documents"))
    learned = {r.doc_id: [(s.kind, s.start, s.end) for s in r.learned] for r in found.collect()}
    assert {i: spans for i, spans in learned.items() if spans} == {
        100: [("phone", 13, 21)], 101: [("phone", 12, 20)], 102: [("phone", 8, 16)]}


def test_text_before_matches(spark, write_documents):
    """What is found before each match is what the text has there."""
    rng = random.Random(14)
    texts = {i: "".join(rng.choices(PARTS + ["word ", "x" * 40], k=rng.randint(1, 25))) for i in range(300)}
    found = pii.scan(read_table(spark, write_documents(list(texts.items())), "documents")).filter("kind is not null")
    for r in found.collect():
        before = texts[r.doc_id][max(0, r.start - pii.CONTEXT_CHARS):r.start]
        words = re.findall(r"[^ \n]+", before)[-2:]
        assert re.findall(r"[^ \n]+", r.before or "")[-2:] == words or (r.before is None and len(words) < 2)


def test_empty_table(spark, write_documents):
    assert jobs.find_document_personal_data(spark, write_documents([])).count() == 0

"""Token alignment against a merge of the libraries' own offsets, one token at a time."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from starmart.llm import jobs
from starmart.llm.token_alignment import _parts, align_texts, common_ends


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return [os.path.join(tokenizer_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def letters():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(rest)}}


def plain_merge(text, files):
    """Tokens of both kinds as (id, bytes), grouped where both end."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    if not text:
        return []
    tok, model, table = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1]), letters()
    tok.encode_special_tokens = True
    a = [(i, bytes(table[c] for c in tok.id_to_token(i))) for i in tok.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in model.encode(text):
        piece = model.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    if any(b"".join(x for _, x in side) != whole for side in (a, b)):
        return []
    groups, own_a, own_b, at_a, at_b = [], [], [], 0, 0
    while a or b:
        if at_a <= at_b:
            i, body = a.pop(0)
            own_a.append(i)
            at_a += len(body)
        else:
            i, body = b.pop(0)
            own_b.append(i)
            at_b += len(body)
        if at_a == at_b:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


TEXTS = [None, "", " ", "plain words, and 12345 numbers", "two  spaces \n\n and\ttabs ", "漢字 かな 🙂 é́",
         "<|endoftext|> <s> </s> <unk> <0x0A>", "▁ is changed by the piece model", "x" * 3000, " " * 2000,
         "same text", "same text", "the cat and the dog " * 400, "\x00\x1c\x7f", "a b 　c"]


def test_equals_a_plain_merge(spark, write_documents, files):
    found = {r.doc_id: r for r in jobs.align_document_tokens(spark, write_documents(list(enumerate(TEXTS)))).collect()}
    merged = {i: plain_merge(t, files) for i, t in enumerate(TEXTS)}
    counts = Counter((a[-1], b[-1]) for groups in merged.values() for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    assert set(found) == set(merged) and not merged[7] and merged[3]
    for i, groups in merged.items():
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups)
        assert tuple(found[i])[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if text else ""), TEXTS[i]


def test_parts_and_lanes_change_nothing(files, monkeypatch):
    text = "Some words,  and\n more of them: 1 234 and Straße. " * 60
    want = plain_merge(text, files)
    assert len(_parts(text, 100)) > 10 and " ".join(_parts(text, 100)) == text
    monkeypatch.setattr("starmart.llm.token_alignment.LANE_BYTES", 7)
    monkeypatch.setattr("starmart.llm.token_alignment.BYTES_PER_STEP", 500)
    monkeypatch.setattr("starmart.llm.token_alignment._parts", lambda t: _parts(t, 100))
    found = align_texts([text.encode(), b"", text.encode()], *files)
    expected = ";".join("|".join(",".join(map(str, x)) for x in g) for g in want).encode()
    assert [f.groups for f in found] == [expected, b"", expected]


def test_common_ends():
    rng = np.random.default_rng(5)
    a, b = (np.unique(rng.integers(1, 5000, 1500)) for _ in range(2))
    for bounds in ([0, 5000], [0, 17, 18, 900, 5000]):
        at_a, at_b = common_ends(a, b, np.array(bounds))
        assert (a[at_a] == np.intersect1d(a, b)).all() and (b[at_b] == a[at_a]).all()


def test_no_documents(spark, write_documents, files):
    assert jobs.align_document_tokens(spark, write_documents([])).collect() == []


def test_repeated_ids_and_nulls(spark, write_documents, files):
    rows = jobs.align_document_tokens(spark, write_documents([(3, "a b"), (3, "a b"), (None, "c")])).collect()
    assert sorted((r.doc_id or 0, r.n_a) for r in rows) == [(0, 1), (3, 2), (3, 2)]

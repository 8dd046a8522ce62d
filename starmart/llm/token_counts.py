"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text above ``chunk_chars`` is never handed to the tokenizer in one piece. It is encoded
chunk by chunk, each chunk reaching back over the end of the one before. The tokenizer
first cuts a text into words by a pattern that only looks ahead, so where both encodings
start a word at the same place, everything after that place is the same in both. The two
are spliced there. When the overlap holds no such place (a run without word breaks), it is
widened until one appears or the chunk starts at the last splice, which is a proven
boundary itself.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
# Characters at a chunk's end whose words the cut may have changed: longer than any
# look-ahead of the word pattern and than the special tokens of common vocabularies.
GUARD_CHARS = 32
# Texts per call of the tokenizer: bounds the encodings held at once.
TEXTS_PER_CALL = 128


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``tokenizers`` JSON file, once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _word_starts(encoding, base: int) -> dict[int, int]:
    """Text position -> index of the token that starts a word there."""
    words, starts, last = encoding.word_ids, {}, None
    for i, (begin, _) in enumerate(encoding.offsets):
        if i == 0 or words[i] != last:
            starts[base + begin] = i
        last = words[i]
    return starts


def encode_long(tokenizer, text: str, chunk_chars: int = CHUNK_CHARS,
                overlap_chars: int = OVERLAP_CHARS) -> list[int]:
    """The ids of ``text``, equal to encoding it whole, from chunks of bounded length."""
    def encode(begin: int, end: int):
        return tokenizer.encode(text[begin:end], add_special_tokens=False)

    ids: list[int] = []
    splice, first, end = 0, 0, min(len(text), chunk_chars)
    left = encode(0, end)
    left_starts = _word_starts(left, 0)
    while end < len(text):
        overlap = overlap_chars
        while True:
            begin = max(splice, end - overlap)
            new_end = min(len(text), end + max(chunk_chars, end - begin))
            right = encode(begin, new_end)
            right_starts = _word_starts(right, begin)
            shared = [p for p in right_starts
                      if begin < p <= end - GUARD_CHARS and p in left_starts]
            if shared or begin == splice:
                break
            overlap *= 2
        if shared:
            splice = max(shared)
            ids += left.ids[first:left_starts[splice]]
            first = right_starts[splice]
        else:  # the new chunk starts at the last splice and replaces the one before
            first = 0
        left, left_starts, end = right, right_starts, new_end
    return ids + left.ids[first:]


def count_texts(tokenizer, texts: list[str | None], chunk_chars: int = CHUNK_CHARS,
                overlap_chars: int = OVERLAP_CHARS) -> list[int]:
    """Token counts of a list of texts; null and empty texts have none."""
    counts = [0] * len(texts)
    short = [i for i, t in enumerate(texts) if t and len(t) <= chunk_chars]
    for k in range(0, len(short), TEXTS_PER_CALL):
        part = short[k:k + TEXTS_PER_CALL]
        encoded = tokenizer.encode_batch_fast([texts[i] for i in part], add_special_tokens=False)
        for i, e in zip(part, encoded):
            counts[i] = len(e)
    for i, t in enumerate(texts):
        if t and len(t) > chunk_chars:
            counts[i] = len(encode_long(tokenizer, t, chunk_chars, overlap_chars))
    return counts


def token_count(text: Column, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS,
                overlap_chars: int = OVERLAP_CHARS) -> Column:
    """Column of token counts (long) of ``text`` under a ``tokenizers`` JSON file.

    No begin, end or other added tokens; special strings inside a text count as the
    tokenizer's default has them. Null and empty texts give 0. ``tokenizer_path`` must
    exist on every executor.
    """
    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(tokenizer_path)
        out: list[int] = []
        for k in range(0, len(texts), TEXTS_PER_CALL):
            out += count_texts(tokenizer, texts.slice(k, TEXTS_PER_CALL).to_pylist(),
                               chunk_chars, overlap_chars)
        return pa.array(out, pa.int64())

    return counted(text)

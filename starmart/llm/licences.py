"""Licence texts and notices found by the digest of their canonical form.

The canonical form of a text has its words in lower case, no punctuation, one spelling for words
that have several, and no copyright lines. Two texts with the same form are the same licence, so
a digest of the whole form is all that is compared: documents, and each of their lines as a text
of its own, are hash-joined with the digests of the known texts.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.licence_texts import EQUIVALENT_SPELLINGS, known_texts
from starmart.llm.tables import text_bytes

TEXTS_PER_STEP = 256

# Lines of running text can start with the same words, depending on where they are broken.
_COPYRIGHT_LINE = re.compile(
    rb"(?im)^[^\w\n]*(?:copyright\b(?!\W{0,40}(?:also|and|are|disclaimer|doctrines|holders?|if|including"
    rb"|interest|laws?|licen[cs]e|like|line|more|notices?|of this|on|or|owner|ownership|patent"
    rb"|permission|resulting|rights|statement|the (?:software|library)|then|those|treaty)\b)"
    rb"|\(c\)(?!\s*(?:you must|the licenses|under patent|representations)\b)"
    rb"|\xc2\xa9|all rights reserved\b).*$")
# "GPLv2+" and "GPL-2.0+" allow later versions.
_OR_LATER = re.compile(rb"(?i)(gpl[ -]?v?[0-9.]+)\+")
_SPELLINGS = {a.encode(): b.encode() for a, b in EQUIVALENT_SPELLINGS.items()}
# Letters, digits and non-ASCII characters make words; A-Z in lower case.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57
                  else 32 for b in range(256))


def canonical(text: bytes) -> bytes:
    """The canonical form; empty for a text of copyright lines or without words."""
    if b"+" in text:
        text = _OR_LATER.sub(rb"\1 or later", text)
    words = _COPYRIGHT_LINE.sub(b"", text).translate(_TO_WORDS).split()
    return b" ".join([_SPELLINGS.get(w, w) for w in words])


def _digests(text: Column) -> Column:
    """Digests of the whole text and then of each line; null for an empty form."""
    def digest(form: bytes) -> bytes | None:
        return xxhash.xxh3_128_digest(form) if form else None

    @F.arrow_udf("array<binary>")
    def digests(texts: pa.Array) -> pa.Array:
        out = []
        for k in range(0, len(texts), TEXTS_PER_STEP):
            for body in texts.slice(k, TEXTS_PER_STEP).to_pylist():
                lines = body.split(b"\n")
                out.append([digest(canonical(body)),
                            *(digest(canonical(x)) for x in lines if len(lines) > 1)])
        return pa.array(out, pa.list_(pa.binary()))

    return digests(text)


def find_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, line_no, licence`` for every document that is a known text as a whole
    (``line_no`` 0) and every line that is one (from 1).

    ``known`` lists (name, text); it is configuration, so its digests are broadcast. Two names
    with the same canonical text both show. Null and empty texts match nothing, and so does a
    text made of copyright lines only. Repeated rows are each reported; texts of any length are
    read as a whole.
    """
    listed = {(name, xxhash.xxh3_128_digest(form)) for name, body in known or known_texts()
              if (form := canonical(body.encode()))}
    digests = docs.sparkSession.createDataFrame(
        [(name, bytearray(d)) for name, d in sorted(listed)], "licence string, digest binary")
    return (docs.select(F.col(doc_id).alias("doc_id"),
                        F.posexplode(_digests(text_bytes(text))).alias("line_no", "digest"))
            .join(F.broadcast(digests), "digest").select("doc_id", "line_no", "licence"))

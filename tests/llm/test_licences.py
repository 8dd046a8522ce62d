from __future__ import annotations

import random
import re
from importlib import resources

from starmart.llm import jobs, licences
from starmart.llm.licence_texts import LICENCE_TEXTS

MIT = dict(reversed(LICENCE_TEXTS[:1]))["MIT"]


def _found(spark, write_documents, rows):
    return sorted(map(tuple, jobs.find_document_licences(spark, write_documents(rows)).collect()))


def test_texts_match_in_other_dress(spark, write_documents):
    dressed = "Copyright (c) 1999 Somebody\n* (C) Another\n\n" + " ".join(
        MIT.upper().replace("SUBLICENSE", "sublicence").replace('"', "''").split())
    rows = [(1, MIT), (2, dressed), (3, MIT + " and more"), (4, MIT.replace("without", "with")),
            (5, "My text.\nlicensed under the APACHE licence version 2.0\nmore"),
            (6, "Released under the MIT License."), (6, "Released under the MIT License.")]
    assert _found(spark, write_documents, rows) == [
        (1, 0, "MIT"), (2, 0, "MIT"), (2, 4, "MIT"), (5, 2, "Apache-2.0"), (6, 0, "MIT"), (6, 0, "MIT")]


def test_odd_rows_match_nothing(spark, write_documents, odd_rows):
    assert _found(spark, write_documents, odd_rows + [(50, "Copyright 2001 X\n(c) Y")]) == []
    assert _found(spark, write_documents, []) == []


def _long_text(name):
    return resources.files("starmart.llm").joinpath("licence_files", f"{name}.txt").read_text("utf-8")


def test_long_texts_match_however_they_are_broken(spark, write_documents):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0",
             "CC0-1.0", "CC-BY-4.0", "Unlicense"]
    rows = [(i, _long_text(name)) for i, name in enumerate(names)]
    terms = _long_text("Apache-2.0").split("APPENDIX")[0]
    rows += [(20, terms), (21, re.sub(r"(?<=\w)\n +(?=copyright)", " ", terms)),
             (22, re.sub("51 Franklin.*USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA",
                         _long_text("GPL-2.0-only"))), (23, terms.replace("perpetual", "brief"))]
    found = [x for x in _found(spark, write_documents, rows) if x[1] == 0]
    assert found == [*((i, 0, name) for i, name in enumerate(names)),
                     (20, 0, "Apache-2.0"), (21, 0, "Apache-2.0"), (22, 0, "GPL-2.0-only")]


def test_notice_lines_name_the_version(spark, write_documents):
    lines = {
        "Licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This program is released under the GPLv2+": "GPL-2.0-or-later",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
        "This library is distributed under the terms of the GNU LGPL v3": "LGPL-3.0-only",
        "Licensed under the GNU Affero General Public License v3.0 or later": "AGPL-3.0-or-later",
        "Licensed under the Mozilla Public License 2.0": "MPL-2.0",
        "This work is released under CC0 1.0.": "CC0-1.0",
        "Licensed under a licence of my own": None,
    }
    assert _found(spark, write_documents, [(1, "\n".join(lines))]) == [
        (1, i, name) for i, name in enumerate(lines.values(), 1) if name]


def test_finds_what_comparing_every_text_finds(spark):
    """Every document and line is compared, word by word, with every known text."""
    known = [("A", "Use it, and keep this notice."), ("B", "Use it\nand keep THIS notice"), ("C", "Use it"),
             ("D", "No warranty.\nUse it"), ("E", "no warranty")]
    words = ["use", "Use", "it", "it,", "and", "keep", "this", "notice.", "no", "warranty", "\n", "\n", "--"]
    draw = random.Random(5)
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 7))) for _ in range(1500)]
    texts += [k for _, k in known] * 3 + ["Use it " * 300_000, "Use it\n" * 50_000]

    def plain(text):
        return re.findall("[a-z]+", text.lower())

    forms = [(name, plain(k)) for name, k in known]
    want = []
    for i, text in enumerate(texts):
        lines = text.split("\n")
        parts = [text, *(lines if len(lines) > 1 else [])]
        want += [(i, at, name) for at, part in enumerate(parts) for name, form in forms if plain(part) == form]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, licences.find_licences(docs, known).collect()))
    assert got == sorted(want) and {name for *_, name in want} == set("ABCDE")

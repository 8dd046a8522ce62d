"""Build small raw tables (manifest, positioned lines, title bytes) for tests.

The rating and title lines used with these helpers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq


def write_tables(root: str, files: list[dict], titles: list[bytes]) -> str:
    """Write ``rating_files``, ``rating_lines`` and ``title_lines`` Parquet tables.

    ``files`` is a list of dicts with ``file_idx``, ``name``, ``kind``, ``lines`` (list
    of str) and optionally ``arrived_at``.
    """
    os.makedirs(root, exist_ok=True)
    manifest = pa.table({
        "file_idx": pa.array([f["file_idx"] for f in files], pa.int64()),
        "file_name": [f["name"] for f in files],
        "kind": [f["kind"] for f in files],
        "arrived_at": pa.array([f.get("arrived_at") for f in files], pa.timestamp("us")),
    })
    fidx, lno, text = [], [], []
    for f in files:
        for i, line in enumerate(f["lines"], start=1):
            fidx.append(f["file_idx"])
            lno.append(i)
            text.append(line)
    lines = pa.table({"file_idx": pa.array(fidx, pa.int64()),
                      "line_no": pa.array(lno, pa.int64()), "line": text})
    title_tab = pa.table({"line_no": pa.array(list(range(1, len(titles) + 1)), pa.int64()),
                          "raw": pa.array(titles, pa.binary())})
    pq.write_table(manifest, f"{root}/rating_files.parquet")
    pq.write_table(lines, f"{root}/rating_lines.parquet")
    pq.write_table(title_tab, f"{root}/title_lines.parquet")
    return root


# The golden example: two bulk rating files passed in this order (their names sort the
# other way on purpose) and a small Latin-1 title catalogue.
GOLDEN_FIRST = [
    "1:", "10,5,2005-01-01", "20,4,2003-12-29", "30,4,2004-02-29", "", "2:",
    "10,5,2005-01-01", "20,5,2005-12-31", "3:", "4:", "40,1,2005-02-30",
]
GOLDEN_SECOND = [
    "50,3,2004-06-15", "5:", "10,2,2004-02-29", "10,3,2004-02-29", "20,7,2005-12-31", "99:",
    "30,3,2005-01-01",
]
GOLDEN_TITLES = [
    "1,2003,Plain Title",
    "2,NULL,Salt, Pepper, and Thyme",
    '3,1999.0,The "Quoted" One',
    "4,,Café Étoile",
    "5,1994,   Padded",
    "6,2001",
]


def golden_tables(root: str) -> str:
    files = [
        {"file_idx": 0, "name": "z_first.txt", "kind": "bulk", "lines": GOLDEN_FIRST},
        {"file_idx": 1, "name": "a_second.txt", "kind": "bulk", "lines": GOLDEN_SECOND},
    ]
    return write_tables(root, files, [t.encode("latin-1") for t in GOLDEN_TITLES])


def arrival(day: int) -> dt.datetime:
    return dt.datetime(2006, 1, day, 12, 0, 0)

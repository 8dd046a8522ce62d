"""Repeated deliveries, batches in any order, and jobs killed half-way."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from starmart import jobs
from starmart.plans import warehouse as W
from starmart.sources.tables import read_raw_tables

from fixture_tables import arrival, write_tables

# Made-up rating files: two bulk files and two deltas that rate the same keys.
FILES = [
    {"file_idx": 0, "name": "b0", "kind": "bulk", "lines": ["1:", "10,5,2005-01-01", "11,4,2005-01-01"]},
    {"file_idx": 1, "name": "b1", "kind": "bulk", "lines": ["1:", "10,1,2005-01-01", "12,3,2005-01-02"]},
    {"file_idx": 5, "name": "d5", "kind": "delta", "arrived_at": arrival(2),
     "lines": ["1:", "10,2,2005-01-01", "13,2,2005-10-01", "14,2,2005-10-01"]},
    {"file_idx": 7, "name": "d7", "kind": "delta", "arrived_at": arrival(1),
     "lines": ["1:", "13,4,2005-10-01", "bad line", "15,1,2005-10-02"]},
]


def _tables(receipts=(), redelivered=()):
    folder = write_tables(tempfile.mkdtemp(prefix="deliveries-"), FILES, [b"1,2000,One"])
    pq.write_table(pa.Table.from_pylist(list(receipts), pa.schema([
        ("receipt_id", pa.int64()), ("file_idx", pa.int64()), ("received_at", pa.timestamp("us")),
        ("size_bytes", pa.int64()), ("md5", pa.string())])), f"{folder}/file_receipts.parquet")
    pq.write_table(pa.Table.from_pylist(list(redelivered), pa.schema([
        ("receipt_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())])),
        f"{folder}/redelivered_lines.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()))


BULK = [(10, 1, 20050101, 5), (11, 1, 20050101, 4), (12, 1, 20050102, 3)]


def test_restating_follows_the_latest_intact_delivery(spark):
    new = ["1:", "16,5,2005-10-03"]
    receipts = [{"receipt_id": 1, "file_idx": 7, "received_at": arrival(1)},
                {"receipt_id": 2, "file_idx": 7, "received_at": arrival(2), "size_bytes": 20},
                {"receipt_id": 3, "file_idx": 7, "received_at": arrival(3), "size_bytes": 999}]
    lines = [{"receipt_id": r, "line_no": i, "line": x} for r in (2, 3) for i, x in enumerate(new, 1)]
    folder = _tables(receipts, lines)
    checked = {r.receipt_id: (r.actual_bytes, r.intact, r.copy_of)
               for r in jobs.verify_deliveries(spark, folder).collect()}
    assert checked == {1: (44, True, None), 2: (19, False, None), 3: (19, False, 2)}
    before = _rows(jobs.incremental_file_merge(spark, folder))
    assert _rows(jobs.restate_redelivered_files(spark, folder)) == before
    receipts[1]["size_bytes"] = 19
    assert _rows(jobs.restate_redelivered_files(spark, _tables(receipts, lines))) == BULK + [
        (13, 1, 20051001, 2), (14, 1, 20051001, 2), (16, 1, 20051003, 5)]
    damaged = [dict(r, size_bytes=1) for r in receipts]
    assert _rows(jobs.restate_redelivered_files(spark, _tables(damaged, lines))) == BULK + [
        (13, 1, 20051001, 2), (14, 1, 20051001, 2)]
    assert _rows(jobs.restate_redelivered_files(spark, _tables())) == before


_LOAD = """
import sys
from starmart import jobs
from starmart.session import get_session
spark = get_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[2]})
print("COUNTS", sorted(map(tuple, jobs.restart_after_stop(spark, sys.argv[1]).collect())), flush=True)
"""


def test_a_killed_load_goes_on_in_a_new_process(spark, sf001):
    shared = tempfile.mkdtemp(prefix="shared-")
    command = [sys.executable, "-c", _LOAD, sf001, shared]
    first = subprocess.Popen(command, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL,
                             start_new_session=True)

    def steps():
        return {os.path.basename(d): os.stat(f"{d}/_DONE").st_mtime_ns
                for d, _, files in os.walk(shared) if "_DONE" in files}

    deadline = time.time() + 120
    while not steps() and first.poll() is None and time.time() < deadline:
        time.sleep(0.05)
    os.killpg(first.pid, 9)
    first.wait()
    done = steps()
    assert done
    out = subprocess.run(command, capture_output=True, text=True, timeout=240).stdout
    want = _rows(W.star_counts(W.build_star(read_raw_tables(spark, sf001))))
    assert f"COUNTS {want}" in out
    assert done.items() <= steps().items()

"""Publishing at the same time, cleaning up versions, and changes between stars."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import deliveries as V
from starmart.sinks import fs, snapshot


def rows(df):
    return sorted(map(tuple, df.collect()))


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def publish(spark, root, *values, **options):
    return snapshot.publish(spark, root, {"numbers": numbers(spark, *values)}, **options)


def content(spark, root, version=None):
    return [r.n for r in snapshot.open_version(spark, root, version)[1]["numbers"].orderBy("n").collect()]


def test_a_publish_on_an_old_version_fails(spark, tmp_path):
    root = str(tmp_path)
    first = publish(spark, root, 1)
    second = publish(spark, root, 1, 2, based_on=first)
    with pytest.raises(snapshot.StarChanged):
        publish(spark, root, 1, 3, based_on=first)
    assert content(spark, root) == [1, 2]
    assert publish(spark, root, 1, 2, 3, based_on=second) > second


def test_a_job_that_stopped_after_winning_is_published_by_the_next(spark, tmp_path, monkeypatch):
    root, write = str(tmp_path), fs.write_marker
    first = publish(spark, root, 1)

    def stop(spark, path, text=""):
        if path.endswith(snapshot.MARKER):
            raise KeyboardInterrupt
        write(spark, path, text)

    monkeypatch.setattr(fs, "write_marker", stop)
    with pytest.raises(KeyboardInterrupt):
        publish(spark, root, 1, 2, based_on=first)
    monkeypatch.setattr(fs, "write_marker", write)
    assert content(spark, root) == [1]
    with pytest.raises(snapshot.StarChanged):
        publish(spark, root, 1, 3, based_on=first)
    assert content(spark, root) == [1, 2]


def test_clean_up(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "star")
    first = publish(spark, root, *range(50))
    shared = snapshot.table_paths(spark, root, first)
    second = publish(spark, root, 100, 101, carry=shared)
    with pytest.raises(Exception):
        snapshot.publish(spark, root, {"numbers": numbers(spark, 1), "bad": numbers(spark, 1).select(F.raise_error(F.lit("stop")))})
    third = publish(spark, root, 200, carry=shared)
    before = {v: content(spark, root, v) for v in (second, third)}
    assert snapshot.clean_up(spark, root, 9) and snapshot.published_versions(spark, root) == [first, second, third]
    removed = snapshot.clean_up(spark, root, 2)
    assert all(deleted for _, deleted in removed)
    assert {v: content(spark, root, v) for v in snapshot.published_versions(spark, root)} == before
    with pytest.raises(FileNotFoundError):
        snapshot.open_version(spark, root, first)
    needed = {f for v in before for found in snapshot.table_paths(spark, root, v).values() for f in found}
    left = {str(p.parent) for p in (tmp_path / "star").rglob("*.parquet")}
    assert left == needed
    assert all(len(fs.file_sizes(spark, f)) == 1 for f in needed)
    assert snapshot.clean_up(spark, root, 2) == []
    assert {v: content(spark, root, v) for v in before} == before


def test_clean_up_leaves_what_others_made(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "star")
    first = publish(spark, root, 1)
    monkeypatch.setattr(fs, "_made", {})
    publish(spark, root, 2)
    found = snapshot.clean_up(spark, root, 1)
    assert (f"{root}/v{first:06d}/numbers", False) in found and fs.exists(spark, f"{root}/v{first:06d}/numbers")
    assert content(spark, root) == [2]


def test_changes_bring_a_copy_in_line(spark, sf001):
    old, new = jobs.incremental_file_merge(spark, sf001), jobs.restate_redelivered_files(spark, sf001)
    changes = V.fact_changes(old, new)
    assert changes.count() > 0
    once = V.apply_changes(old, changes)
    assert rows(once) == rows(new) == rows(V.apply_changes(once, changes))
    assert V.fact_changes(new, new).isEmpty()


def test_delivery_delays(spark):
    # Made-up deliveries: late in the evening and just after midnight, damaged ones, none at all.
    files = spark.createDataFrame([(1, "a", "delta"), (1, "a", "delta"), (2, "b", "delta"), (3, "c", "delta"), (4, "d", "bulk")],
                                  "file_idx long, file_name string, kind string").withColumn("arrived_at", F.lit(None).cast("timestamp"))
    receipts = spark.createDataFrame([(10, 1, "2006-01-01 23:59:00"), (11, 1, "2006-01-02 00:01:00"), (12, 1, "2006-01-09 00:00:00"),
                                      (13, 2, "2006-01-01 00:00:00"), (14, 99, "2006-01-01 00:00:00")],
                                     "receipt_id long, file_idx long, at string").withColumn("received_at", F.to_timestamp("at"))
    verified = spark.createDataFrame([(10, False), (11, True), (12, True), (13, False), (14, True)], "receipt_id long, intact boolean")
    assert rows(V.delivery_delays(files, receipts, verified)) == [(1, 11, 1), (2, None, None), (3, None, None)]

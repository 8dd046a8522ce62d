"""Versioned star snapshots: readers see all tables of one load or none.

A publish writes every table under a new version folder ``v000001``, ``v000002``, ...
and only then writes the version's ``_PUBLISHED`` marker. Readers open the newest
version that has a marker, so a publish that is running or that failed is invisible.
A publish never deletes or overwrites anything; :func:`clean_up` removes old versions.

A job that builds on the newest version says so (``based_on``). If another job has published
since, its publish fails with :class:`StarChanged`, and it has to look at the new version first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import STAR_SCHEMAS
from starmart.sinks import fs

MARKER = "_PUBLISHED"
# What the marker will say, written when all tables are complete.
READY = "_READY"
# Set by a clean-up before it deletes a version's folders: readers no longer see it.
RETIRED = "_RETIRED"
# Folders whose files are smaller than this on average are merged by a clean-up.
SMALL_FILE_BYTES = 32 << 20
MERGED_FILE_BYTES = 256 << 20


class StarChanged(RuntimeError):
    """Another job has published since the version that this publish builds on."""


def _version_name(n: int) -> str:
    return f"v{n:06d}"


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, root):
        if name.startswith("v") and name[1:].isdigit():
            out.append(int(name[1:]))
    return sorted(out)


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root`` that have not been retired, oldest first."""
    bases = {v: f"{root}/{_version_name(v)}" for v in _versions(spark, root)}
    return [v for v, base in bases.items()
            if fs.exists(spark, f"{base}/{MARKER}") and not fs.exists(spark, f"{base}/{RETIRED}")]


def _claim_version(spark: SparkSession, root: str, attempts: int = 20) -> tuple[int, str]:
    """Take the next version number by creating its folder's claim marker; a publisher
    running at the same time gets the following number instead."""
    for _ in range(attempts):
        taken = _versions(spark, root)
        version = (taken[-1] + 1) if taken else 1
        base = f"{root}/{_version_name(version)}"
        if fs.create_new(spark, f"{base}/_CLAIMED"):
            return version, base
    raise RuntimeError(f"could not claim a new version under {root}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            layout=None, carry: dict[str, list[str]] | None = None,
            based_on: int | None = None) -> int:
    """Write ``tables`` as a new version under ``root`` and mark it complete.

    ``layout`` optionally maps a table name to a function ``(df, path) -> None`` that
    writes it (for clustered layouts); other tables are written as plain Parquet.
    ``carry`` maps a table name to folders of earlier versions that stay part of it:
    the new version's table is those folders plus the newly written rows, so loaded
    rows are never rewritten. Tables are written in the given order (dimensions
    before the fact when listed first). With ``based_on`` the new version must directly
    follow that one, or :class:`StarChanged` is raised. Returns the new version number.
    """
    version, base = _claim_version(spark, root)
    _running.add(base)
    try:
        return _write_version(spark, root, version, base, tables, layout or {}, carry or {}, based_on)
    finally:
        _running.discard(base)


# Version folders that this process is writing now.
_running: set[str] = set()


def _write_version(spark: SparkSession, root: str, version: int, base: str, tables: dict[str, DataFrame],
                   layout, carry: dict[str, list[str]], based_on: int | None) -> int:
    paths: dict[str, list[str]] = {}
    counts: dict[str, int] = {}
    for name, df in tables.items():
        path = fs.claim_folder(spark, f"{base}/{name}")
        writer = layout.get(name)
        if writer is None:
            df.write.mode("errorifexists").parquet(path)
        else:
            writer(df, path)
        paths[name] = list(carry.get(name, [])) + [path]
        counts[name] = spark.read.parquet(*paths[name]).count()
    for name, old in carry.items():
        if name not in paths:
            paths[name] = list(old)
            counts[name] = spark.read.parquet(*old).count()
    text = json.dumps({"version": version, "paths": paths, "rows": counts})
    if based_on is not None:
        fs.write_marker(spark, f"{base}/{READY}", text)
        _follow(spark, root, based_on, version)
    fs.write_marker(spark, f"{base}/{MARKER}", text)
    return version


def _follow(spark: SparkSession, root: str, based_on: int, version: int) -> None:
    """Make ``version`` the one successor of ``based_on``; the file system decides between jobs.

    A job that stops right after it won has written all its tables, so the next one to come here
    publishes them for it."""
    claim = f"{root}/_followed/{_version_name(based_on)}"
    if published_versions(spark, root)[-1] == based_on and fs.create_new(spark, claim, str(version)):
        return
    winner = fs.read_marker(spark, claim)
    if winner:
        base = f"{root}/{_version_name(int(winner))}"
        if base not in _running and not fs.exists(spark, f"{base}/{MARKER}") and fs.exists(spark, f"{base}/{READY}"):
            fs.write_marker(spark, f"{base}/{MARKER}", fs.read_marker(spark, f"{base}/{READY}"))
    raise StarChanged(f"version {based_on} under {root} is no longer the newest")


def table_paths(spark: SparkSession, root: str, version: int) -> dict[str, list[str]]:
    """The folders making up each table of a complete version."""
    base = f"{root}/{_version_name(version)}"
    # A clean-up that merged files has written where the tables are now; the last one counts.
    marks = sorted(p.rsplit("/", 1)[-1] for p in fs.list_files(spark, base))
    marks = [m for m in marks if m.startswith(MARKER) and not m.endswith(".inprogress")]
    meta = json.loads(fs.read_marker(spark, f"{base}/{marks[-1]}") or "{}") if marks else {}
    return meta.get("paths", {})


def open_version(spark: SparkSession, root: str, version: int | None = None
                 ) -> tuple[int, dict[str, DataFrame]]:
    """The tables of ``version`` (default: the newest complete one)."""
    versions = published_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no published snapshot under {root}")
    v = versions[-1] if version is None else version
    if v not in versions:
        raise FileNotFoundError(f"snapshot {v} under {root} is not complete")
    return v, {name: _read(spark, name, paths)
               for name, paths in table_paths(spark, root, v).items()}


def _read(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """A table's folders; star tables show their own columns, whatever else the files hold."""
    df = spark.read.parquet(*paths)
    return df.select(*STAR_SCHEMAS[name].fieldNames()) if name in STAR_SCHEMAS else df


def _merge_small_files(spark: SparkSession, root: str, versions: list[int]) -> None:
    """Rewrite table folders of many small files as few large ones and point the versions to them.
    A version's tables move in one step, to a new list of paths."""
    moved: dict[str, str] = {}
    for folder in sorted({f for v in versions for found in table_paths(spark, root, v).values() for f in found}):
        sizes = fs.file_sizes(spark, folder)
        files = max(1, -(-sum(sizes) // MERGED_FILE_BYTES))
        if folder.startswith(f"{root}/") and len(sizes) > files and sum(sizes) < SMALL_FILE_BYTES * len(sizes):
            moved[folder] = fs.claim_folder(spark, f"{root}/_merged/{uuid.uuid4().hex[:12]}")
            spark.read.parquet(folder).coalesce(files).write.parquet(moved[folder])
    _repoint(spark, root, versions, moved)


def _repoint(spark: SparkSession, root: str, versions: list[int], moved: dict[str, str]) -> None:
    """Tell each version that some of its folders have been rewritten elsewhere. All tables of a version
    change in one step."""
    for v in versions:
        tables = table_paths(spark, root, v)
        now = {name: [moved.get(f, f) for f in found] for name, found in tables.items()}
        if now != tables:
            base = f"{root}/{_version_name(v)}"
            number = sum(p.rsplit("/", 1)[-1].startswith(MARKER) for p in fs.list_files(spark, base))
            fs.write_marker(spark, f"{base}/{MARKER}-{number:04d}", json.dumps({"version": v, "paths": now}))


def rewrite(spark: SparkSession, root: str, change: Callable[[str, DataFrame], DataFrame | None]) -> list[str]:
    """Change the rows of every published version under ``root``.

    ``change(table name, rows)`` gives a folder's new rows, or None where they stay as they are. A folder
    that several versions share is rewritten once. Returns the folders that no version needs any more.
    """
    versions, moved = published_versions(spark, root), {}
    folders = {f: name for v in versions for name, found in table_paths(spark, root, v).items() for f in found}
    for folder, name in sorted(folders.items()):
        new = change(name, spark.read.parquet(folder))
        if new is not None:
            moved[folder] = fs.claim_folder(spark, f"{root}/_rewritten/{uuid.uuid4().hex[:12]}")
            new.write.parquet(moved[folder])
    _repoint(spark, root, versions, moved)
    return sorted(moved)


def clean_up(spark: SparkSession, root: str, keep: int) -> list[tuple[str, bool]]:
    """Keep the newest ``keep`` complete versions and remove what none of them needs.

    Small files of kept versions are merged first. Returns every folder under ``root`` that is no
    longer needed, and whether it was deleted: only folders that this run itself made are, the others
    are listed for whoever owns them. What failed publishes left counts as not needed; the folders of
    a publish that is under way in this process stay. Other jobs' unfinished versions are only listed
    when a newer version is complete.
    """
    if keep < 1:
        raise ValueError("at least one version must be kept")
    published = published_versions(spark, root)
    kept = published[-keep:]
    if not kept:
        return []
    _merge_small_files(spark, root, kept)
    needed = [f for v in kept for found in table_paths(spark, root, v).values() for f in found]
    for v in published[:-keep]:
        fs.create_new(spark, f"{root}/{_version_name(v)}/{RETIRED}")
    candidates = {f for f in fs.own_folders(spark) if f.startswith(f"{root}/")}
    candidates |= {f"{root}/{_version_name(v)}/{name}" for v in _versions(spark, root) if v < kept[-1]
                   for name in fs.list_dirs(spark, f"{root}/{_version_name(v)}")}
    unneeded = [f for f in sorted(candidates)
                if not any(n == f or n.startswith(f"{f}/") for n in needed)
                and not any(f.startswith(f"{base}/") for base in _running)]
    return [(f, fs.delete_own(spark, f)) for f in unneeded]

"""Small file-system helpers over Hadoop's FileSystem, so they work on any Spark storage
(local disk, HDFS, object stores). Only what this process itself made can be deleted."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the plain files directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file atomically enough for a completion flag: the file is
    written under a temporary name and then renamed into place."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".inprogress")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not publish marker {path}")


def create_new(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a small file only if nothing exists at ``path``; True when this call
    created it (the file system decides between concurrent callers)."""
    fs, p = _fs(spark, path)
    try:
        out = fs.create(p, False)
    except Exception:
        return False
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


# Folders that this process is the first to write, by the application that made them.
_made: dict[str, set[str]] = {}


def claim_folder(spark: SparkSession, path: str) -> str:
    """Remember a folder that this run is about to make, so that it may delete it later. A folder
    that is already there belongs to somebody else and is not remembered."""
    if not exists(spark, path):
        _made.setdefault(spark.sparkContext.applicationId, set()).add(path)
    return path


def own_folders(spark: SparkSession) -> set[str]:
    """Folders that this run made and has not deleted."""
    return set(_made.get(spark.sparkContext.applicationId, ()))


def delete_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this run made it; False, and nothing happens, if it did not."""
    if path not in own_folders(spark):
        return False
    fs, p = _fs(spark, path)
    fs.delete(p, True)
    _made[spark.sparkContext.applicationId].discard(path)
    return True


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes of all data files anywhere under ``path``."""
    fs, p = _fs(spark, path)
    found, sizes = fs.listFiles(p, True), []
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            sizes.append(status.getLen())
    return sizes


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths`` (names, sizes, modification times),
    which changes whenever any input file is added, removed or rewritten."""
    import hashlib
    h = hashlib.sha1()
    for path in paths:
        fs_, p = _fs(spark, path)
        it = fs_.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode("utf-8"))
    return h.hexdigest()[:16]

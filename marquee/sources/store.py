"""Keyed tables stored as immutable snapshots.

A table is a folder of numbered snapshot folders (``v000001``, ...).  Writers
never touch an existing snapshot: an upsert reads the latest one, merges the
updates by key and writes the result as the next snapshot, so a reader always
sees a complete version and a failed write leaves the previous one intact.
Folders are listed with the Hadoop file system of the path, so the same code
works on local disks and on shared cluster storage.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def files_fingerprint(spark: SparkSession, path: str, extra: str = "") -> str:
    """Hash of a table's files (names, sizes, modification times) and ``extra``."""
    fs, root = file_system(spark, path)
    files = fs.listFiles(root, True)
    parts = [extra]
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


def _versions(spark: SparkSession, table: str, complete_only: bool) -> list[str]:
    fs, root = file_system(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            if not complete_only or fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(name)
    return [f"{table.rstrip('/')}/{n}" for n in sorted(out, key=lambda n: int(n[1:]))]


def snapshots(spark: SparkSession, table: str) -> list[str]:
    """Complete snapshot folders of a table, oldest first.  A folder without the
    success marker (a write that died) is never read."""
    return _versions(spark, table, complete_only=True)


def latest_snapshot(spark: SparkSession, table: str) -> str | None:
    found = snapshots(spark, table)
    return found[-1] if found else None


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    path = latest_snapshot(spark, table)
    return spark.read.parquet(path) if path else None


def assert_unique(df: DataFrame, keys) -> None:
    """Raise when a key occurs twice or is NULL (checked on the keyed aggregate)."""
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    bad = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
           .where((F.col("_n") > 1) | null_key)
           .limit(1).count())
    if bad:
        raise ValueError(f"key {keys} is not unique or has NULLs")


def write_snapshot(spark: SparkSession, df: DataFrame, table: str) -> str:
    """Write ``df`` as the next snapshot of ``table`` and return its path."""
    # Number past every version folder, complete or not, so a retry after a
    # failed write never collides with the leftover folder.
    found = _versions(spark, table, complete_only=False)
    nxt = int(found[-1].rsplit("/", 1)[1][1:]) + 1 if found else 1
    path = f"{table.rstrip('/')}/{_PREFIX}{nxt:06d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def upsert_table(spark: SparkSession, table: str, updates: DataFrame, keys) -> DataFrame:
    """Merge ``updates`` into the latest snapshot by ``keys`` (updated keys
    replaced, other keys kept, new keys added), check the key, write the next
    snapshot and return it."""
    keys = list(keys)
    current = read_latest(spark, table)
    if current is None:
        merged = updates
    else:
        kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    # The key check and the write read the same rows; keep them (spilling to
    # disk as needed) so the upstream work runs once.
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_unique(merged, keys)
        path = write_snapshot(spark, merged, table)
    finally:
        merged.unpersist()
    return spark.read.parquet(path)

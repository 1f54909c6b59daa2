"""Keyed tables split by a hash of their key, so that an update rewrites only the parts it touches.

A table is a folder with a description (``table.json``: keys, purpose, columns, number of parts),
data folders that are never changed, and numbered versions (``versions/000001.json``, ...), each a
list of the data folder that holds each part.  A version is added in one step after its data are
complete, so readers see all of an update or nothing of it, and earlier versions stay readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.sources.store import assert_unique, file_system

PART = "_part"


def _read_json(spark: SparkSession, path: str) -> dict | None:
    fs, file = file_system(spark, path)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _add_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new file; fails if it exists, so of two writers one is told."""
    fs, file = file_system(spark, path)
    stream = fs.create(file, False)
    try:
        stream.write(bytearray(json.dumps(content, indent=1).encode()))
    finally:
        stream.close()


def describe(spark: SparkSession, table: str) -> dict | None:
    """``keys``, ``description``, ``parts`` and ``schema`` of a table, or None if there is no such table."""
    return _read_json(spark, f"{table}/table.json")


def versions(spark: SparkSession, table: str) -> list[int]:
    fs, folder = file_system(spark, f"{table}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())


def _parts_of(spark: SparkSession, table: str, version: int | None) -> dict[str, str]:
    """The data folder of each part in a version; none before the first."""
    return _read_json(spark, f"{table}/versions/{version:06d}.json")["parts"] if version else {}


def _read_parts(spark: SparkSession, table: str, parts: dict[str, str]) -> DataFrame:
    schema = StructType.fromJson(describe(spark, table)["schema"])
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{table}/{folder}/{PART}={part}" for part, folder in parts.items()))


def read_keyed(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The latest version of a table, or the given one."""
    return _read_parts(spark, table, _parts_of(spark, table, version or max(versions(spark, table), default=None)))


def _part_number(known: dict) -> Column:
    return F.pmod(F.xxhash64(*known["split"]), F.lit(known["parts"])).cast("int").alias(PART)


def read_matching(keys: DataFrame, table: str) -> DataFrame:
    """Rows of the latest version whose values of the columns of ``keys`` occur there.

    ``keys`` must have the columns by which the table is split, in the table's types; only
    the parts that can hold them are read."""
    spark = keys.sparkSession
    folders = _parts_of(spark, table, max(versions(spark, table), default=None))
    touched = {str(r[0]) for r in keys.select(_part_number(describe(spark, table))).distinct().collect()}
    rows = _read_parts(spark, table, {part: folder for part, folder in folders.items() if part in touched})
    return rows.join(keys, keys.columns, "left_semi")


def merge_keyed(updates: DataFrame, table: str, keys: Sequence[str], description: str = "", parts: int = 64,
                split: Sequence[str] | None = None) -> DataFrame:
    """Merge ``updates`` by key and return the table: known keys are replaced, new ones added, others kept.

    The first call creates the table with its ``keys``, ``description``, columns and number of
    ``parts``; later calls keep these.  Keys of ``updates`` must be distinct and not NULL.
    Parts are cut by a hash of all keys, or of those in ``split``: a table that gets new days is
    split by day, so a new day leaves most others alone.  Merging the same rows again changes nothing."""
    spark, keys = updates.sparkSession, list(keys)
    known = describe(spark, table)
    if known is None:
        known = {"keys": keys, "split": list(split or keys), "description": description, "parts": parts, "schema": updates.schema.jsonValue()}
        _add_json(spark, f"{table}/table.json", known)
    elif known["keys"] != keys:
        raise ValueError(f"{table} is keyed by {known['keys']}, not {keys}")
    columns = StructType.fromJson(known["schema"]).names
    part = _part_number(known)
    updates = updates.select(*columns, part)
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_unique(updates, keys)
        touched = {str(r[0]) for r in updates.select(PART).distinct().collect()}
        last = max(versions(spark, table), default=0)
        folders = _parts_of(spark, table, last)
        old = _read_parts(spark, table, {part: folder for part, folder in folders.items() if part in touched})
        merged = old.join(updates.select(*keys), keys, "left_anti").select(*columns, part).unionByName(updates)
        folder = f"data/{uuid.uuid4().hex[:12]}"
        merged.repartition(PART).write.partitionBy(PART).parquet(f"{table}/{folder}")
    finally:
        updates.unpersist()
    if touched or not last:
        _add_json(spark, f"{table}/versions/{last + 1:06d}.json", {"parts": {**folders, **dict.fromkeys(sorted(touched), folder)}})
    return read_keyed(spark, table)

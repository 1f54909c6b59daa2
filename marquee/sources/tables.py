"""Reading the named tables of a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Readers return
lazy DataFrames, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TABLES = (
    "movies", "members", "ratings", "event_messages", "raw_events", "movie_vectors",
    "api_requests", "training_runs", "run_predictions", "user_feature_snapshots",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table by name from ``root``; ``fmt`` may name any batch source."""
    if fmt == "parquet":
        return spark.read.parquet(table_path(root, name))
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{name}")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


#: CSV that keeps every text apart: ``\\N`` is NULL, and quotes, blanks and line breaks stay.
LOSSLESS_CSV = {"header": True, "quote": '"', "escape": '"', "nullValue": "\\N", "lineSep": "\n",
                "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_FORMATS = {"": "parquet", "parquet": "parquet", "orc": "orc", "csv": "csv"}


def snapshot_format(path: str) -> str:
    """The format a path's suffix names; a path without one is Parquet."""
    suffix = posixpath.splitext(path.rstrip("/"))[1].lstrip(".").lower()
    if suffix not in _FORMATS:
        raise ValueError(f"unsupported snapshot format: {path}")
    return _FORMATS[suffix]


def snapshot_load(spark: SparkSession, path: str, fmt: str | None = None,
                  schema: StructType | None = None) -> DataFrame:
    """Load a monitoring snapshot by its path's format, or by ``fmt``.

    CSV needs a header.  With a ``schema`` it is read as ``LOSSLESS_CSV``, so text
    made of digits stays text; without one its types are inferred."""
    fmt = fmt or snapshot_format(path)
    if fmt == "csv" and schema is None:
        return spark.read.csv(path, header=True, inferSchema=True)
    if fmt == "csv":
        return spark.read.options(**LOSSLESS_CSV, multiLine=True, enforceSchema=False).schema(schema).csv(path)
    return spark.read.format(fmt).load(path)

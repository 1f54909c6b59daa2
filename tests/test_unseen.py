"""Recommendations without known movies, and keyed tables.  All factors and ratings are made up for the test."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.sources import keyed


def test_an_update_rewrites_only_its_parts(spark, tmp_path):
    table = f"{tmp_path}/t"
    rows = spark.range(500).select("id", F.lit("old").alias("v"))
    keyed.merge_keyed(rows, table, ["id"], "made up", parts=16)
    before = set(keyed.read_keyed(spark, table).inputFiles())
    update = spark.createDataFrame([("new", 7), ("new", 900)], "v string, id long")
    for _ in range(2):
        got = {r.id: r.v for r in keyed.merge_keyed(update, table, ["id"]).collect()}
        assert got == {**dict.fromkeys(range(500), "old"), 7: "new", 900: "new"}
    after = set(keyed.read_keyed(spark, table).inputFiles())
    assert len(after - before) <= 2 and len(after & before) >= 14
    assert keyed.read_keyed(spark, table, version=1).where("v = 'new'").count() == 0
    assert keyed.describe(spark, table)["description"] == "made up"
    with pytest.raises(ValueError):
        keyed.merge_keyed(update.union(update), table, ["id"])
    with pytest.raises(ValueError):
        keyed.merge_keyed(update, table, ["v"])
    assert keyed.merge_keyed(update.limit(0), table, ["id"]).count() == 501

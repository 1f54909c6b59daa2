"""Tuning and file import.  Ratings and file lines are made up for the test where they aren't read from the tables."""

import os

import pytest

from marquee.operators import ratings as ops
from marquee.plans import ratings


def test_malformed_lines_keep_their_text(spark, tmp_path):
    time = "2024-01-02T03:04:05.000006Z"
    bad = [f"1,2,{time}", f"1,2,3.5,{time},9", f"x,2,3.5,{time}", f"1,,3.5,{time}", f"1,2,5.5,{time}", "1,2,3.5,soon", " ", f"1,2,NaN,{time}", '1,"2']
    (tmp_path / "r.csv").write_text("\n".join([ops.RATING_LINE, f"1,2,3.5,{time}", f"1,2,3.5,{time}", *bad]) + "\n")
    (tmp_path / "m.csv").write_text('movie_id,title,genres,year\n1,"A ""b"",\nc",Drama|,1999\n2,,,\nx,Lost,,\n3,Twice,,\n3,Twice,,\n')
    lines = ratings.import_files(spark, str(tmp_path / "r.csv"), str(tmp_path / "m.csv"), str(tmp_path / "out")).collect()
    assert sorted(r.rejected_line for r in lines if r.rejected_line is not None) == sorted(bad)
    assert [(r.user_id, r.movie_id, r.rating, r.timestamp.microsecond) for r in lines if r.rejected_line is None] == 2 * [(1, 2, 3.5, 6)]
    movies = spark.read.parquet(str(tmp_path / "out" / "movies")).orderBy("movie_id").collect()
    assert [tuple(r) for r in movies] == [(1, 'A "b",\nc', ["Drama"], 1999), (2, None, [], None)]
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected_lines")).where("file = 'movies'").collect()
    assert [r.rejected_line for r in rejected] == ["x,Lost,,"]

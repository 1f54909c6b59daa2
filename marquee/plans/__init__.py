"""End-to-end jobs.  Each job takes ``(spark, root, ...)``: it reads the named
tables under ``root`` and returns a lazy DataFrame.  Next to a job whose result
can be stated in SQL sits that SQL as a constant (``<JOB>_SQL``), written for
DuckDB over the same tables; the test suite compares the two."""

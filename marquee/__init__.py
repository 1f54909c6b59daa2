"""marquee: recommendation analytics as Spark DataFrame jobs.

Subpackages:

* ``functions``  -- column expressions (time parsing, genres, text, vectors).
* ``sources``    -- table readers, fixed schemas and the event message decoder.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks (features,
  evaluation, ranking, retrieval, drift, monitoring).
* ``streaming``  -- Structured Streaming jobs over the event topic.
* ``plans``      -- end-to-end jobs ``job(spark, root, ...) -> DataFrame`` that read
  the named tables under ``root`` and run the operators.
"""

__version__ = "0.1.0"

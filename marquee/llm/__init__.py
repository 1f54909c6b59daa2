"""Jobs that prepare text and vectors for training language models.

Each module holds one operator with its own interface and one job function
``job(spark, root)`` that applies it to a whole table.  Nothing else in the
package imports this one.
"""

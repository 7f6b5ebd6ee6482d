"""Batch jobs.

A job is a function of ``(spark, folder)`` that reads its inputs from the folder and returns a
DataFrame; all other arguments are keyword options. Jobs that write tables take an ``output``
folder, which defaults to a new folder under ``spark.checkpoint.dir``.

Unless documented otherwise, jobs ignore impressions with a null display or ad id, count duplicate
rows, and treat only ``clicked = 1`` as a click. A *warm* ad has at least one click, and a *cold* ad
has none.

Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding jobs.
"""

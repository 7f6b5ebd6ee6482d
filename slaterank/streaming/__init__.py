"""Structured Streaming jobs that incrementally update stored tables as files arrive.

A job is a function of ``(spark, folder)``. By default it processes all available files, stops, and
returns its table. When rerun with the same ``output``, it resumes from its checkpoint, even after
a crash.

Logs arrive days late and no row may be dropped, so no job sets a watermark. Without one, state per
display, hour or user would grow unbounded in Spark's state store. That state is kept in Parquet
tables instead, and each batch reads only the part it needs.
"""

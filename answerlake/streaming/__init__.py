"""Streaming jobs.

Like batch jobs, these are called as ``job(spark, data_dir, **options)``. Each call processes all
available input, stops, and returns the stored result. Progress is checkpointed in ``work_dir``, so
rerunning with the same folder processes only new input. Each job also has a ``start_`` function
that accepts any streaming source and can run continuously.

Exports overlap and may arrive months late, so no job uses a watermark or drops late data. The
required history is persisted in Parquet tables on shared storage; Spark's state store holds at
most one row per project.
"""

"""Batch jobs.

Every job is called as ``job(spark, data_dir, **options)`` and returns a DataFrame. ``data_dir``
contains the inputs (see :mod:`answerlake.sources.lake`). Jobs that write output take ``work_dir``
(see :class:`answerlake.sinks.workspace.Workspace`). Most jobs that quarantine invalid input also
take ``strict``, which fails the job if any input is quarantined.
"""

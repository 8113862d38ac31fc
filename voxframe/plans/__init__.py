"""Entry points: one ``(spark, path, **params)`` function per job.

Each reads the tables below ``path`` (a folder of ``<table>.parquet``) and
returns the job's DataFrame.  Where a job's result can be stated in SQL, its
DuckDB reference query sits in ``voxframe/plans/sql/<job>.sql`` and the test
suite compares the two.
"""

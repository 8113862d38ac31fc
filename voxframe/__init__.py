"""voxframe: Spark jobs over the data that voice and chat agents produce.

Runs, their event logs, campaigns and contact lists, prices and usage,
knowledge-base documents and stored agent graphs are read as DataFrames;
every job is a plain ``DataFrame -> DataFrame`` function in
``voxframe.operators`` and a ``(spark, path)`` entry point in
``voxframe.plans``.
"""

__version__ = "0.1.0"

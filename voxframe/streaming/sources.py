"""Streaming readers over landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxframe.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder`` with the table's declared schema.

    ``glob`` selects names in ``folder`` (default ``<table>*.parquet``), so one landing
    folder can hold several tables.  A name may be a file or a folder of files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{glob or f'{table}*.parquet'}")

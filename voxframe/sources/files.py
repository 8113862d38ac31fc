"""File sources: uploaded contact CSVs and knowledge-base documents."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxframe.operators.knowledge import MAX_DOCUMENT_BYTES, MIME_TYPES


def read_contacts(spark: SparkSession, path: str, key_prefix: str | None = None) -> DataFrame:
    """Contact CSV files as ``contact_rows`` (file_key, line_no, cells), as wide as the header.

    Quoted fields may span lines, so each file is parsed whole by one task;
    line numbers come from the order of rows inside that file, counting from
    1 for the header.  ``file_key`` is the file path with ``key_prefix``
    removed.
    """
    raw = (
        spark.read.option("header", False).option("multiLine", True).option("escape", '"')
        .option("mode", "PERMISSIVE").csv(path)
    )
    cells = F.array(*[F.col(c) for c in raw.columns])
    f = raw.select(F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_order"), cells.alias("cells"))
    key = F.regexp_replace("_file", "^" + (key_prefix or ""), "") if key_prefix else F.col("_file")
    numbered = f.withColumn("line_no", F.row_number().over(Window.partitionBy("_file").orderBy("_order")).cast("long"))
    # Each file's header fixes its width (the reader pads every row to the
    # widest file with nulls): short lines are padded with "" and extra cells
    # are dropped, as the importer treats them.
    # A blank cell inside the header is null too, so the width is the place of its last filled cell.
    filled = F.transform("cells", lambda c, i: F.when(c.isNotNull(), i + 1).otherwise(0))
    header_width = F.coalesce(F.array_max(filled), F.lit(0))
    width = F.max(F.when(F.col("line_no") == 1, header_width)).over(Window.partitionBy("_file"))
    numbered = numbered.withColumn("_width", width)
    cells = F.transform(F.slice("cells", 1, F.greatest(F.col("_width"), F.lit(1))), lambda c: F.coalesce(c, F.lit("")))
    return numbered.select(key.alias("file_key"), "line_no", cells.alias("cells"))

def read_documents(spark: SparkSession, path: str, max_bytes: int = MAX_DOCUMENT_BYTES) -> DataFrame:
    """Uploaded document files with SHA-256, MIME type from the extension and the size gate."""
    files = spark.read.format("binaryFile").load(path)
    ext = F.lower(F.regexp_extract("path", r"(\.[^./\\]*)$", 1))
    mime = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in MIME_TYPES.items() for x in kv]), ext),
                      F.lit("application/octet-stream"))
    too_large = F.col("length") > max_bytes
    return files.select(
        "path", F.regexp_extract("path", r"([^/]+)$", 1).alias("filename"), F.col("length").alias("file_size_bytes"),
        F.sha2("content", 256).alias("file_hash"), mime.alias("mime_type"),
        F.when(too_large, "failed").otherwise("pending").alias("processing_status"),
        F.when(too_large, "too_large").alias("reason"), "modificationTime",
    )


def without_written(rows: DataFrame, folder: str, key: list[str]) -> DataFrame:
    """``rows`` whose key is not yet in the Parquet table under ``folder``; all of them while there is no table."""
    try:
        written = rows.sparkSession.read.parquet(folder)
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return rows
    return rows.join(written.select(*key), key, "left_anti")

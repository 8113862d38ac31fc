"""Documents in flat token files, found by their end-of-document ids.

A token file is nothing but token ids of two or four bytes, one document after
the other, each closed by an end id.  No index says where documents begin.
Blocks of the files are searched side by side; a prefix scan over the blocks'
summaries then tells each block which document runs into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxframe.session import materialize


def count_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2, block: int = 1 << 22) -> DataFrame:
    """One row per document: ``file``, ``document`` (from 0), ``start``, ``n_tokens`` and ``ended``.

    ``start`` is the place of the document's first id in its file; ``n_tokens``
    leaves out the end id, so an empty document has none.  Ids after a file's
    last end id are a document that has not ended; a file without ids has no
    documents.  Bytes short of a whole id at a file's end are ignored.  Each
    task reads ``block`` ids at a time from any file system that pyarrow knows.
    """
    files = spark.read.format("binaryFile").load(folder).select(
        F.col("path").alias("file"), F.floor(F.col("length") / width).alias("size"))
    blocks = files.where("size > 0").select(
        "file", "size", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / block))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, at in zip(*(c.to_pylist() for c in batch.columns)):
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_file(path) as source:
                    data = source.read_at(width * min(block, size - at * block), width * at * block)
                ends = np.flatnonzero(np.frombuffer(data, dtype=f"<u{width}") == end_id) + at * block
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([at]), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(blocks.select("file", "size", "block").repartition(tasks, "file", "block")
                        .mapInArrow(search, "file string, block long, ends array<long>"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.element_at("ends", -1)
    summary = found.select("file", "block", F.size("ends").alias("count"), F.when(F.size("ends") > 0, last).alias("last"))
    carried = summary.select(
        "file", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.lit(-1)) + 1).alias("open"))
    whole = (
        found.join(carried, ["file", "block"])
        .select("file", "before", F.posexplode(F.arrays_zip(
            F.concat(F.array("open"), F.transform("ends", lambda e: e + 1)).alias("start"), F.col("ends").alias("end"))))
        .where("col.end is not null")
        .select("file", (F.col("before") + F.col("pos")).alias("document"), "col.start",
                (F.col("col.end") - F.col("col.start")).alias("n_tokens"), F.lit(True).alias("ended"))
    )
    rest = (
        summary.groupBy("file").agg(F.sum("count").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"))
        .join(files, "file").where("size > start")
        .select("file", "document", "start", (F.col("size") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    )
    return whole.unionByName(rest)

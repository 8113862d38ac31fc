"""Hard negatives: the other labels' vectors that score just below an anchor's positives.

Scores are inner products of whole numbers, so results are exact.  Vectors are
dealt by length, and no bucket is asked that is too short for the score sought.
In a bucket each coordinate has a sorted list of the unit vectors' values.  A
score sought leaves a feasible range in the lists of the anchor's largest
coordinates, and only vectors in all those ranges are multiplied out.  The score
sought rises as better vectors are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.session import materialize

SPREAD = 0.9  # vectors of one grade differ in length by this factor at most
LARGEST = 1 << 22  # components beyond count as this, so that scores fit 64 bits
FOCUS = 3  # coordinates whose lists are intersected
_BUCKET = 1024
_LEAST, _MOST = -(1 << 62), 1 << 62


class Bucket:
    """Vectors of similar length with the sorted list of each coordinate."""

    def __init__(self, names: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.names, self.labels, self.vectors, self.longest = names, labels, vectors, float(lengths.max())
        self.unit = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.unit, axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0).T.copy()

    def feasible(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray | slice:
        """Rows whose cosine with ``unit`` can reach ``cosine``, by their focus coordinates.

        The angles of two unit vectors to one axis differ by no more than the angle between them.
        """
        room = math.acos(max(-1.0, min(1.0, cosine))) + 1e-7
        ranges = []
        for f in focus:
            angle = math.acos(max(-1.0, min(1.0, unit[f])))
            low, high = math.cos(min(math.pi, angle + room)), math.cos(max(0.0, angle - room))
            a, b = np.searchsorted(self.sorted[f], (low, high + 1e-12))
            ranges.append((b - a, f, a, b, low, high))
        size, f, a, b, *_ = min(ranges)
        if 4 * size > 3 * len(self.names):  # multiplying all is cheaper than picking most
            return slice(None)
        rows = self.order[a:b, f]
        for _, g, _, _, low, high in sorted(ranges)[1:]:
            values = self.unit[rows, g]
            rows = rows[(values >= low) & (values <= high + 1e-12)]
        return rows


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1).astype(np.int64)


def search(candidates: pa.Table, asked: pa.Table, same: bool, k: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each score band of each query, up to ``k`` best candidates in it: query, band's name, ids and scores."""
    names, labels = candidates["id"].to_numpy(), np.array(candidates["label"].to_pylist(), dtype=object)
    vectors, queries = _matrix(candidates, "vector"), _matrix(asked, "vector")
    largest = max(1, np.abs(vectors).max(initial=0)) * max(1, np.abs(queries).max(initial=0)) * vectors.shape[1]
    if largest < 1 << 53:  # doubles hold every score exactly, and multiply faster
        vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    buckets = [Bucket(names[i], labels[i], vectors[i], lengths[i]) for i in np.split(order, range(_BUCKET, len(order), _BUCKET))]
    for name, label, query, bands in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), queries, asked["bands"].to_pylist()):
        length = math.sqrt(float((query.astype(np.float64) ** 2).sum()))
        unit = query / max(length, 1.0)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        floors = [band["low"] for band in bands]
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in bands]
        for bucket in buckets:
            sought, reach = min(floors), length * bucket.longest
            if sought > reach * (1 + 1e-12):
                break  # the other buckets are no longer
            # With a cosine below 0 a shorter vector may score higher, so nothing can be left out.
            rows = bucket.feasible(unit, focus, sought / reach) if sought > 0 else slice(None)
            scores = (bucket.vectors[rows] @ query).astype(np.int64)
            fits = (bucket.names[rows] != name) & ((bucket.labels[rows] == label) == same) & (scores >= sought)
            own, scores = bucket.names[rows][fits], scores[fits]
            for i, band in enumerate(bands):
                inside = (scores >= floors[i]) & (scores <= band["high"])
                if inside.any():
                    who, what = np.concatenate((found[i][0], own[inside])), np.concatenate((found[i][1], scores[inside]))
                    keep = np.lexsort((who, -what))[:k]
                    found[i] = who[keep], what[keep]
                    if len(keep) == k:
                        floors[i] = int(what[keep[-1]])
        for band, (who, what) in zip(bands, found):
            yield name, band["of"], who, what


def _best(rows: DataFrame, asked: DataFrame, same: bool, k: int, block: int, group: int) -> DataFrame:
    """``query``, ``of`` (the band), ``id``, ``score`` and ``rank`` of the ``k`` best rows in each band of each query."""
    keys = ["size", "label"] if same else ["size"]
    grades = rows.groupBy(*keys, "grade").agg(F.count("*").alias("n"), F.max("length").alias("longest")).select(
        *keys, "grade", "longest", F.ceil(F.col("n") / block).cast("int").alias("parts"))
    turns = max(1, -(-asked.count() // group))
    dealt = rows.join(grades, [*keys, "grade"]).select(
        *keys, "grade", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "id", "vector",
        *([] if same else ["label"]), F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    # Lengths lie between 1 and LARGEST times the root of the size, so a size has under 250 grades.
    ranges = grades if same else F.broadcast(grades)
    reachable = F.exists("bands", lambda b: b["low"] <= F.col("length") * F.col("longest") * (1 + 1e-12))
    sent = asked.join(ranges, keys).where(reachable).select(
        *(F.col(c).alias(c) for c in (*keys, *([] if same else ["label"]), "grade", "id", "vector", "bands")),  # new columns, unlike ``dealt``'s
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int").alias("turn"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search(left, right, same, k)) if left.num_rows and right.num_rows else []
        sizes = [len(who) for _, _, who, _ in found]
        whole = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, dtype=np.int64) for i in (2, 3)]
        return pa.table({"query": pa.array(np.repeat([f[0] for f in found], sizes).astype(np.int64)),
                         "of": pa.array(np.repeat([f[1] for f in found], sizes).astype(np.int64)),
                         "id": pa.array(whole[0]), "score": pa.array(whole[1])})

    together = [*keys, "grade", "part", "turn"]
    found = dealt.groupBy(*together).cogroup(sent.groupBy(*together)).applyInArrow(run, "query long, of long, id long, score long")
    order = Window.partitionBy("query", "of").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
         positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256,
         block: int = 8192, group: int = 16384) -> DataFrame:
    """Each anchor's best rows of its own label, and for each of them the best rows of other labels in a band below.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  ``anchors`` picks the anchors among the
    rows.  Components are multiplied by ``scale`` and rounded down; a score is the
    inner product with the anchor, and equal scores go by the smaller id.  ``band`` is
    the range of a negative's score in percent of the positive's.

    Rows without an id or a label take no part, nor do vectors that are null or hold a
    null, NaN or infinite component.  Of rows that share an id the one with the least
    label and vector counts.  Only vectors of an anchor's size are compared with it.
    Scaled components count as 2^22 at most.  An anchor without positives, or a positive
    without negatives, has no rows.  Tasks compare about ``block`` rows with ``group``
    anchors, however common a label or a length is.
    """
    wide = F.col(vector_column).cast("array<double>")
    usable = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(wide, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    rows = materialize(
        vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable)
        .groupBy(F.col(id_column).cast("long").alias("id"))
        .agg(F.min(F.struct(F.col(label_column).alias("label"), whole.alias("vector"))).alias("row"), F.max(anchors).alias("anchor"))
        .select("id", "anchor", "row.*").withColumn("size", F.size("vector")).withColumn("length", length)
        .withColumn("grade", F.when(F.col("length") >= 1, F.floor(F.log("length") / -math.log(SPREAD))).otherwise(-1).cast("int")))
    asked = rows.where("anchor").drop("anchor", "grade")

    def bands(*parts: Column) -> Column:
        return F.struct(*(p.cast("long").alias(n) for p, n in zip(parts, ("of", "low", "high"))))

    own = _best(rows, asked.withColumn("bands", F.array(bands(F.lit(0), F.lit(_LEAST), F.lit(_MOST)))), True, positives, block, group)
    own = materialize(own.select(F.col("query").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    least, most = band
    # A positive below 0 leaves no band: its lower end lies above its upper end.
    sought = own.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(bands(
        F.col("positive_id"), F.expr(f"(positive_score * {least} + 99) div 100"), F.expr(f"positive_score * {most} div 100"))).alias("bands"))
    found = _best(rows, asked.join(sought, F.col("id") == F.col("anchor_id")).drop("anchor_id"), False, negatives, block, group)
    found = found.select(F.col("query").alias("anchor_id"), F.col("of").alias("positive_id"), "rank",
                         F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(own, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

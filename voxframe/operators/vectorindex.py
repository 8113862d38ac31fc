"""A stored list index over chunk vectors for approximate search.

Centres are trained in two levels on a bounded sample of each embedding model's
vectors: groups first, then lists within each group, so placing a vector costs
two short comparisons however many lists there are.  Every chunk is placed.  The
index is a folder: ``centers``, and ``chunks`` partitioned by model and list, so
a search reads only the lists that its queries probe.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_CENTERS = "embedding_model string, list int, center array<double>, group int, group_center array<double>"
_TURNS = 12


def _means(vectors: np.ndarray, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``k`` unit centres of unit vectors and the centre of each vector."""
    centers = vectors[np.sort(np.random.default_rng(seed).choice(len(vectors), min(k, len(vectors)), replace=False))]
    for _ in range(_TURNS):
        own = (vectors @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, own, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(lengths > 0, sums / np.maximum(lengths, 1e-300), centers)
    return centers, (vectors @ centers.T).argmax(axis=1)


def _unit(column: pd.Series) -> np.ndarray:
    vectors = np.vstack(column.to_numpy()).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def train_lists(chunks: DataFrame, lists: int = 100, most_vectors: int = 20_000, seed: int = 7) -> DataFrame:
    """Centres of about ``lists`` lists for each embedding model.

    ``chunks`` has ``chunk_id``, ``embedding_model`` and ``embedding`` without zero vectors.
    About ``most_vectors`` vectors of each model are used, chosen by a hash of the chunk id.
    """
    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk_id")
        vectors, out = _unit(rows["embedding"]), []
        groups, own = _means(vectors, max(1, round(lists**0.5)), seed)
        for g, center in enumerate(groups):
            members = vectors[own == g]
            if len(members):
                share = max(1, round(lists * len(members) / len(vectors)))
                out += [(rows["embedding_model"].iloc[0], 0, c.tolist(), g, center.tolist()) for c in _means(members, share, seed)[0]]
        found = pd.DataFrame(out, columns=["embedding_model", "list", "center", "group", "group_center"])
        return found.assign(list=range(len(found)))

    sizes = chunks.groupBy("embedding_model").agg(F.count("*").alias("n"))
    chosen = F.pmod(F.xxhash64("chunk_id"), F.lit(1 << 30)) < F.lit(most_vectors) / F.col("n") * (1 << 30)
    sample = chunks.join(sizes, "embedding_model").where(chosen).select("chunk_id", "embedding_model", "embedding")
    return sample.groupBy("embedding_model").applyInPandas(train, _CENTERS)


@dataclass
class Lists:
    """One model's centres."""

    groups: np.ndarray
    centers: np.ndarray
    group_of: np.ndarray

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The list of each unit vector: the nearest one in the nearest group."""
        group, out = (vectors @ self.groups.T).argmax(axis=1), np.empty(len(vectors), dtype=np.int32)
        for g in np.unique(group):
            lists = np.flatnonzero(self.group_of == g)
            out[group == g] = lists[(vectors[group == g] @ self.centers[lists].T).argmax(axis=1)]
        return out

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """All lists in the order of their distance from each unit vector."""
        return np.argsort(-(vectors @ self.centers.T), axis=1, kind="stable").astype(np.int32)


def _models(centers: DataFrame) -> dict[str, Lists]:
    """The centres as arrays; they are as many as the lists, which the index's builder bounds."""
    out = {}
    for model, rows in centers.toPandas().sort_values("list").groupby("embedding_model"):
        groups = rows.drop_duplicates("group").sort_values("group")
        numbers = {g: i for i, g in enumerate(groups["group"])}
        out[model] = Lists(np.vstack(groups["group_center"].to_numpy()), np.vstack(rows["center"].to_numpy()),
                           rows["group"].map(numbers).to_numpy())
    return out


def write_index(chunks: DataFrame, folder: str, lists: int = 100, most_vectors: int = 20_000, seed: int = 7) -> None:
    """Train the lists and write every chunk under its model and list; other columns are kept."""
    spark = chunks.sparkSession
    train_lists(chunks, lists, most_vectors, seed).write.parquet(f"{folder}/centers")
    models = spark.sparkContext.broadcast(_models(spark.read.parquet(f"{folder}/centers")))

    @F.pandas_udf("int")
    def place(model: pd.Series, embedding: pd.Series) -> pd.Series:
        out = pd.Series(0, index=model.index)
        for name, at in model.groupby(model).groups.items():
            out[at] = models.value[name].place(_unit(embedding[at]))
        return out

    placed = chunks.withColumn("list", place("embedding_model", "embedding"))
    # A random part of the key splits long lists over tasks; small ones still make few files.
    placed.repartition("embedding_model", "list", F.floor(F.rand(seed) * 4)).write.partitionBy("embedding_model", "list").parquet(f"{folder}/chunks")


def probe(spark: SparkSession, folder: str, queries: DataFrame, probes: int = 10) -> tuple[DataFrame, DataFrame]:
    """The queries with each of their ``probes`` nearest lists, and the index's chunks.

    Only lists that hold a chunk of the query's organization count, as a search filtered
    by organization can find nothing in the others.
    """
    models = spark.sparkContext.broadcast(_models(spark.read.parquet(f"{folder}/centers")))
    chunks = spark.read.parquet(f"{folder}/chunks")

    @F.pandas_udf("array<int>")
    def nearest(model: pd.Series, embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(model), index=model.index, dtype=object)
        for name, at in model.groupby(model).groups.items():
            if name in models.value:
                out[at] = pd.Series(list(models.value[name].nearest(_unit(embedding[at]))), index=at)
        return out

    held = chunks.select("organization_id", "embedding_model", "list").distinct()
    order = Window.partitionBy("query_id").orderBy("near")
    near = (queries.select("*", F.posexplode(nearest("embedding_model", "embedding")).alias("near", "list"))
            .join(held, ["organization_id", "embedding_model", "list"], "left_semi")
            .withColumn("near", F.row_number().over(order)).where(F.col("near") <= probes).drop("near"))
    return near, chunks

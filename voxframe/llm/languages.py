"""Language of documents from character n-grams, through bit-sliced Bloom filters.

All languages share one table of bit masks.  An n-gram has a few rows in it, and
a language's bit is set in all of them if the language contains the n-gram; so a
few look-ups return every language that does.  A document's language is the one
whose bit most of its n-grams have, after taking off the hits that a filter as
full as the language's gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.llm.words import byte_slices, mix, text_buffer

SIZES = (3, 4, 5)  # bytes of an n-gram
UNKNOWN = "und"
_HASHES = 3
_SPAN = 1 << 18  # bytes looked at together
_FOLD = np.full(256, 32, dtype=np.uint8)  # what isn't an ASCII letter or part of a longer character is a space
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' lower-case letters, with a space around each text, and where each text begins."""
    lower = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = text_buffer(pc.binary_join_element_wise("", lower, "", " "))
    return _FOLD[data], offsets


def grams(data: np.ndarray, at: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, the n-grams that begin in the span at ``at``, and which of them count.

    Two spaces in a row end an n-gram, which keeps neighbouring texts apart.
    """
    span = min(_SPAN, len(data) - at)
    part = np.full(span + SIZES[-1], 32, dtype=np.uint64)
    own = data[at : at + len(part)]
    part[: len(own)] = own
    apart = (part[:-1] == 32) & (part[1:] == 32)
    code, split = part[:span].copy(), np.zeros(span, dtype=bool)
    for i in range(1, SIZES[-1]):
        code |= part[i : i + span] << np.uint64(8 * i)
        split |= apart[i - 1 : i - 1 + span]
        if i + 1 in SIZES:
            yield code | np.uint64((i + 1) << 56), ~split


def rows_of(code: np.ndarray, rows: int) -> list[np.ndarray]:
    """The table's rows of each n-gram; ``rows`` is a power of two."""
    mixed = mix(code)
    return [((mixed >> np.uint64(i * 21)) & np.uint64(rows - 1)).astype(np.int64) for i in range(_HASHES)]


@dataclass
class Model:
    """The languages, a table of masks for each 64 of them, and what to expect of each."""

    languages: list[str]
    tables: np.ndarray
    chance: np.ndarray  # share of foreign n-grams that hit by chance
    usual: np.ndarray  # share of its own texts' n-grams that a language contains
    commonest: int

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, how many of its n-grams each language seems to contain, and how many there are."""
        data, offsets = letters(texts)
        hits, total = np.zeros((len(texts), len(self.languages)), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for at in range(0, len(data), _SPAN):
            bounds = np.clip(offsets - at, 0, min(_SPAN, len(data) - at))

            def of_texts(flags: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])

            for code, counts in grams(data, at):
                total += of_texts(counts)
                rows = rows_of(code, self.tables.shape[1])
                for i, table in enumerate(self.tables):
                    mask = table[rows[0]] & table[rows[1]] & table[rows[2]]
                    for j in range(64 * i, min(64 * i + 64, len(self.languages))):
                        hits[:, j] += of_texts((mask >> table.dtype.type(j % 64)) & table.dtype.type(1) & counts)
        return hits, total

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's language and that language's part of all languages' corrected counts."""
        hits, total = self.hits(texts)
        real = np.maximum(0, hits - total[:, None] * self.chance) / (1 - self.chance) / self.usual
        sums = real.sum(axis=1)
        best = np.where(sums > 0, real.argmax(axis=1), self.commonest)
        return best, np.where(sums > 0, real.max(axis=1) / np.where(sums > 0, sums, 1), 0.0)


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
        most_documents: int = 2_000, most_grams: int = 50_000, foreign: float = 0.25, rows: int = 1 << 20) -> Model:
    """Learn the languages of ``docs``; rows without a text or a language are left out.

    About ``most_documents`` documents of each language are read, chosen by a hash, and
    each language keeps its ``most_grams`` commonest n-grams.  An n-gram belongs to a
    language if it makes up at least ``foreign`` of the share that it has where it is
    commonest: quotations and wrong labels don't count.  ``rows``, a power of two, is the
    length of the table of masks.
    """
    known = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("language"))
    sizes = {r.language: r["count"] for r in known.groupBy("language").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((0, rows), dtype=np.uint64), np.zeros(0), np.ones(0), 0)
    parts = F.create_map(*(F.lit(x) for n in languages for x in (n, int(min(1.0, most_documents / sizes[n]) * (1 << 30)))))
    sample = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < parts[F.col("language")]).select("text", "language")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 1 << 22):
                for language in pc.unique(part.column(1)).to_pylist():
                    data, _ = letters(part.filter(pc.equal(part.column(1), language)).column(0))
                    codes = np.concatenate([c[ok] for at in range(0, len(data), _SPAN) for c, ok in grams(data, at)])
                    own, n = np.unique(codes, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(own), pa.string()), pa.array(own.astype(np.int64)), pa.array(n)], ["language", "gram", "n"])

    counts = sample.mapInArrow(count, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    in_language, of_gram = Window.partitionBy("language"), Window.partitionBy("gram")
    share = counts.withColumn("total", F.sum("n").over(in_language)).withColumn("share", F.col("n") / F.col("total"))
    own = share.withColumn("most", F.max("share").over(of_gram)).where(F.col("share") >= foreign * F.col("most"))
    order = F.row_number().over(in_language.orderBy(F.desc("n"), "gram"))
    kept = own.withColumn("order", order).where(F.col("order") <= most_grams).select("language", "gram", "share").toPandas()

    width = next((w for w in (8, 16, 32) if len(languages) <= w), 64)
    tables = np.zeros((-(-len(languages) // 64), rows), dtype=f"u{width // 8}")
    chance, usual = np.zeros(len(languages)), np.ones(len(languages))
    for i, language in enumerate(languages):
        grams_of = kept[kept["language"] == language]
        bit = tables.dtype.type(1 << i % 64)
        for at in rows_of(grams_of["gram"].to_numpy(np.int64).astype(np.uint64), rows):
            tables[i // 64][at] |= bit
        chance[i] = np.mean(tables[i // 64] & bit != 0) ** _HASHES
        usual[i] = grams_of["share"].sum() or 1.0
    return Model(languages, tables, np.minimum(chance, 0.999), usual, int(np.argmax([sizes[n] for n in languages])))


def identify(docs: DataFrame, model: Model, text_column: str = "text", into: str = "lang_pred", score_into: str = "score") -> DataFrame:
    """``docs`` with each whole text's language and a score from 0 to 1.

    A null text or one without any letter is ``und`` with score 0, and so is every text if
    no language was learned.  Letters that no language knows give the commonest language
    with score 0; equal counts give the language that sorts first.  Columns named like the
    results are replaced.
    """
    if not model.languages:
        return docs.withColumns({into: F.lit(UNKNOWN), score_into: F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language string, score double>")
    def found(texts: pa.Array) -> pa.Array:
        parts = [shared.value.identify(p.column(0)) for p in byte_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        best, score = (np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(2))
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best, pa.int64()))
        return pa.StructArray.from_arrays([names, pa.array(score, pa.float64())], ["language", "score"])

    text, row = F.col(text_column), "_" + "_".join(docs.columns)  # a name that no column has
    has_letter = F.coalesce(text.rlike("\\p{L}"), F.lit(False))
    return docs.withColumn(row, found(text)).withColumns({
        into: F.when(has_letter, F.col(row)["language"]).otherwise(UNKNOWN),
        score_into: F.when(has_letter, F.col(row)["score"]).otherwise(0.0)}).drop(row)

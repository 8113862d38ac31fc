"""URL filtering: host and path rules, and a list of URLs looked up through a Bloom filter.

The list may be far larger than memory.  A blocked Bloom filter of fixed size
lets most unlisted URLs pass without a shuffle; only possible hits go through
an exact hash join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One odd multiplier for each of the eight 32-bit words of a block.
_SALTS = (0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31)
# Query parameters that name where a visitor came from, not what the page shows.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"


class Rule(NamedTuple):
    """``entry`` is a host and the start of a path, such as ``example.net/en/``."""

    verdict: str
    entry: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for the URLs of one page; null without ``://``.

    Scheme, fragment, a final slash and tracking parameters go; the other
    parameters are sorted.
    """
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    page = F.concat(host_of(url), F.regexp_replace(path_of(url), r"/\z", ""))
    full = F.when(F.size(kept) > 0, F.concat(page, F.lit("?"), F.array_join(kept, "&"))).otherwise(page)
    return F.when(F.instr(url, "://") > 0, full)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Entry and verdict of the longest rule that fits the host, or a domain above it, and the path's start."""
    entry, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.entry)):
        name, slash, rest = rule.entry.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        entry = F.when(fits, F.lit(rule.entry)).otherwise(entry)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return entry, verdict


class BlockedBloom:
    """A Bloom filter of 256-bit blocks; a key sets one bit in each word of one block."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def build(cls, keys: DataFrame, most_blocks: int = 1 << 17) -> BlockedBloom:
        """From a column ``key`` of 64-bit hashes.

        ``most_blocks`` bounds the filter (4 MiB by default) however long the
        list is; past about three million keys more false positives get
        through to the exact join.
        """
        blocks, listed = 1, keys.count()
        while blocks < most_blocks and blocks * 24 < listed:
            blocks *= 2
        low, high = (F.shiftrightunsigned("key", at).bitwiseAND(F.lit(65535)) for at in (0, 16))
        bit = [F.call_function("shiftleft", F.lit(1).cast("long"),
                               F.shiftrightunsigned(low * s + high * (s >> 1), 20).bitwiseAND(F.lit(31)).cast("int"))
               for s in _SALTS]
        rows = (
            keys.where("key is not null")
            .select(F.pmod(F.shiftrightunsigned("key", 32), F.lit(blocks)).alias("block"),
                    *[b.alias(f"w{i}") for i, b in enumerate(bit)])
            .groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(8)])
            .toPandas()
        )
        words = np.zeros((blocks, 8), dtype=np.int64)
        if len(rows):
            words[rows["block"].to_numpy(np.int64)] = rows[[f"w{i}" for i in range(8)]].to_numpy(np.int64)
        return cls(words.astype(np.uint32))

    def test(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be listed; never false for one that is."""
        key = keys.astype(np.int64).view(np.uint64)
        block = self.words[((key >> np.uint64(32)) % np.uint64(len(self.words))).astype(np.int64)]
        low, high = key & np.uint64(65535), (key >> np.uint64(16)) & np.uint64(65535)
        found = np.ones(len(key), dtype=bool)
        for i, s in enumerate(_SALTS):
            at = ((low * np.uint64(s) + high * np.uint64(s >> 1)) >> np.uint64(20)) & np.uint64(31)
            found &= (block[:, i] >> at.astype(np.uint32)) & 1 == 1
        return found


def look_up(urls: DataFrame, listed: DataFrame, column: str = "url") -> DataFrame:
    """``urls`` with the columns of their entry in ``listed``, null for unlisted ones.

    ``listed`` has one row for each value of ``column``.  Null URLs are unlisted.
    """
    spark = urls.sparkSession
    bloom = spark.sparkContext.broadcast(BlockedBloom.build(listed.select(F.xxhash64(column).alias("key"))))

    @F.pandas_udf("boolean")
    def possible(keys: pd.Series) -> pd.Series:
        return pd.Series(bloom.value.test(keys.to_numpy()))

    marked = urls.withColumn("_possible", F.col(column).isNotNull() & possible(F.xxhash64(column)))
    extra = [f.name for f in listed.schema if f.name != column]
    nothing = {name: F.lit(None).cast(listed.schema[name].dataType) for name in extra}
    return (
        marked.where("_possible").join(listed, column, "left")
        .unionByName(marked.where("not _possible").withColumns(nothing))
        .drop("_possible")
    )


def judge_urls(
    pages: DataFrame, rules: list[Rule], listed: DataFrame, id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """One row per page: ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``first_id``.

    A page that a rule fits gets the verdict of the longest such rule.  Any
    other page is blocked if ``listed`` (canonical ``url``, ``first_id``) holds
    its URL for another page, and allowed otherwise.  A null URL, or one
    without ``://``, has an empty host and path and is allowed.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"),
                        canonical(url).alias("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    repeated = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("id"))
    return look_up(rows, listed).select(
        "id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(repeated, "block").otherwise("allow")).alias("verdict"), "first_id",
    )


def fetched_repeatedly(pages: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Canonical URLs that several pages were fetched from, with the smallest page id."""
    return (
        pages.select(canonical(F.col(url_column)).alias("url"), F.col(id_column).alias("id"))
        .where("url is not null").groupBy("url")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("_last"))
        .where("_last > first_id").drop("_last")
    )

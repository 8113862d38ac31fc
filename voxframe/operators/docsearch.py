"""Documentation pages: Markdown sections and field-weighted keyword search.

Pages are split into sections (Markdown headings, or HTML ``<h1>``..``<h6>``
for raw web pages).  A stored index holds every term's score on every page and
section, so texts are tokenised once, and a search reads only the partitions of
its queries' terms.  Pages lie in blocks.  A search scores each block on its own
and shuffles only its best pages, never the pairs of a query and a section.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxframe.functions.text import strip
from voxframe.session import checkpoint_path

# Words too common to rank on (matched case-insensitively).
STOP_WORDS = (
    "a", "an", "and", "are", "at", "be", "by", "can", "do", "for", "from", "how", "i", "if", "in",
    "is", "it", "me", "my", "of", "on", "or", "the", "to", "what", "when", "where", "with", "you", "your",
)
MAX_HITS = 25

# (field, weight, cap) for whole-page fields and for sections.
PAGE_FIELDS = (("path", 6, 3), ("title", 10, 2), ("breadcrumb", 4, 2), ("hint", 7, 3), ("aliases", 7, 3))
SECTION_FIELDS = (("title", 7, 2), ("content", 1, 4))


def tokens(text: Column) -> Column:
    """Lower-cased ``[A-Za-z0-9_]+`` tokens of two or more characters, stop words removed."""
    toks = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([a-z0-9_]+)"), 1)
    return F.filter(toks, lambda t: (F.length(t) >= 2) & ~t.isin(*STOP_WORDS))


def normalized(text: Column) -> Column:
    return F.array_join(tokens(text), " ")


def _slug(title: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(F.lower(F.trim(title)), r"[^a-z0-9\s-]", ""), r"\s+", "-")


def split_sections(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name_col: str | None = None) -> DataFrame:
    """Markdown -> sections (title, slug, level, content) after stripping front matter.

    Text before the first heading is the ``Overview`` section (kept when not
    blank).  The page title is the front matter's ``title``, else the first
    heading, else the file name (or the id).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fm = F.regexp_extract(text, r"^---[ \t]*\n([\s\S]*?)\n---[ \t]*(\n|$)", 1)
    body = F.regexp_replace(text, r"^---[ \t]*\n[\s\S]*?\n---[ \t]*(\n|$)", "")
    fm_title = F.regexp_extract(fm, r"(?m)^title:\s*[\"']?(.*?)[\"']?\s*$", 1)
    name = F.col(name_col) if name_col else F.col(id_col).cast("string")
    d = docs.select(F.col(id_col).alias(id_col), body.alias("body"), F.when(fm_title != "", fm_title).alias("fm_title"), name.alias("name"))
    lines = d.select(id_col, "fm_title", "name", F.posexplode(F.split("body", "\n")).alias("ln", "line"))
    heading = F.regexp_extract("line", r"^(#{1,6})\s+(.*?)\s*$", 1)
    lines = lines.withColumn("hashes", heading).withColumn("is_head", F.col("hashes") != "")
    w = Window.partitionBy(id_col).orderBy("ln").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = lines.withColumn("section_no", F.sum(F.col("is_head").cast("int")).over(w))
    sec = lines.groupBy(id_col, "section_no").agg(
        F.first("fm_title").alias("fm_title"), F.first("name").alias("name"),
        F.max(F.when(F.col("is_head"), F.regexp_extract("line", r"^#{1,6}\s+(.*?)\s*$", 1))).alias("head"),
        F.max(F.when(F.col("is_head"), F.length("hashes"))).alias("level"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(~F.col("is_head"), F.struct("ln", "line")))),
                                 lambda s: s["line"]), "\n").alias("content"),
    )
    sec = sec.where((F.col("section_no") > 0) | (strip("content") != ""))
    first_head = Window.partitionBy(id_col)
    page_title = F.coalesce(F.col("fm_title"), F.min_by("head", F.when(F.col("section_no") > 0, F.col("section_no"))).over(first_head), F.col("name"))
    title = F.when(F.col("section_no") == 0, F.lit("Overview")).otherwise(F.col("head"))
    return sec.select(
        id_col, F.col("section_no").cast("int").alias("section_no"), title.alias("title"), _slug(title).alias("slug"),
        F.coalesce("level", F.lit(0)).cast("int").alias("level"), strip("content").alias("content"), page_title.alias("page_title"),
    )


def html_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw web pages -> (pages: page_id, path, title; sections: page_id, section_no, title, content)."""
    html = F.col("html")
    body = F.regexp_replace(html, r"(?is)<(script|style|nav|head)[^>]*>.*?</\1>", " ")
    marked = F.regexp_replace(body, r"(?is)<h([1-6])[^>]*>(.*?)</h\1>", "\n\u0001$2\u0002\n")
    text = F.regexp_replace(F.regexp_replace(marked, r"(?s)<[^>]+>", " "), r"&[a-z]+;|&#[0-9]+;", " ")
    p = pages.select(
        "page_id",
        F.regexp_replace(F.regexp_extract("url", r"^[a-z]+://[^/]+(/[^?#]*)?", 1), "^$", "/").alias("path"),
        F.trim(F.regexp_replace(F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title>", 1), r"&[a-z]+;", " ")).alias("title"),
        text.alias("text"),
    )
    parts = p.select("page_id", F.posexplode(F.split("text", "\u0001")).alias("section_no", "part"))
    sections = parts.select(
        "page_id", F.col("section_no").cast("int").alias("section_no"),
        F.when(F.col("section_no") == 0, F.lit("Overview")).otherwise(F.trim(F.substring_index("part", "\u0002", 1))).alias("title"),
        F.trim(F.when(F.col("section_no") == 0, F.col("part")).otherwise(F.substring_index("part", "\u0002", -1))).alias("content"),
    )
    return p.drop("text"), sections


def _texts(rows: DataFrame, section_no: Column, name: str, fields: tuple) -> DataFrame:
    """Pages or sections with the normalised texts of ``fields``, in that order (empty where a column is missing)."""
    held = [normalized(F.col(field)) if field in rows.columns else F.lit("") for field, _, _ in fields]
    return rows.where("page_id IS NOT NULL").select("page_id", section_no.cast("int").alias("section_no"), F.col(name).alias("name"), F.array(*held).alias("fields"))


def write_index(pages: DataFrame, sections: DataFrame, folder: str, buckets: int = 64, block_chars: int = 16_000_000) -> None:
    """Write the search index of pages and their sections to the new folder ``folder``.

    ``texts`` holds the normalised texts of pages (``section_no`` null) and sections, in which phrases
    are looked up.  Pages are dealt into blocks of about ``block_chars`` characters.  ``postings`` holds
    each term's scores on a block's texts, partitioned by a hash of the term, so a search reads only its
    terms' partitions.
    """
    spark = pages.sparkSession
    _texts(pages, F.lit(None), "path", PAGE_FIELDS).unionByName(_texts(sections, F.col("section_no"), "title", SECTION_FIELDS)).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    chars = texts.agg(F.sum(F.length(F.concat_ws("", "fields")))).first()[0] or 0
    blocks = max(1, math.ceil(chars / block_chars))
    spark.range(1).select(F.lit(buckets).alias("buckets"), F.lit(blocks).alias("blocks")).write.parquet(f"{folder}/layout")
    postings = texts.drop("name").withColumn("block", _bucket(F.col("page_id"), blocks)).groupBy("block").applyInArrow(
        _postings, "block int, term string, places array<int>, scores array<int>")
    postings.withColumn("bucket", _bucket(F.col("term"), buckets)).write.partitionBy("bucket").parquet(f"{folder}/postings")


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _places(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each text of a block: its page's number, its section (-1: the page itself) and its place in that order."""
    page = pd.factorize(texts["page_id"].to_pandas(), sort=True)[0].astype(np.int64)
    section = pc.fill_null(texts["section_no"], -1).to_numpy().astype(np.int64)
    return page, section, np.unique(page * (section.max() + 2) + section + 1, return_inverse=True)[1]


def _postings(texts: pa.Table) -> pa.Table:
    """A block's terms with the places of their texts and the capped and weighted counts, summed over the fields."""
    texts = texts.combine_chunks()
    _, section, place = _places(texts)
    fields = PAGE_FIELDS + SECTION_FIELDS
    size = pc.list_value_length(texts["fields"]).to_numpy()
    field = _ranges(np.where(section < 0, 0, len(PAGE_FIELDS)), size)
    words = pc.split_pattern(pc.list_flatten(texts["fields"]), " ").combine_chunks()
    terms = pc.list_flatten(words).dictionary_encode()
    of = pc.list_parent_indices(words).to_numpy()
    places = int(place.max()) + 1
    key = (terms.indices.to_numpy().astype(np.int64) * places + np.repeat(place, size)[of]) * len(fields) + field[of]
    key, count = np.unique(key, return_counts=True)
    weight, cap = (np.array([f[i] for f in fields])[key % len(fields)] for i in (1, 2))
    key //= len(fields)
    first = _firsts(key)
    term, place = np.divmod(key[first], places)
    score = np.add.reduceat(np.minimum(count, cap) * weight, first)
    ends = pa.array(np.searchsorted(term, np.arange(len(terms.dictionary) + 1)), pa.int32())
    found = pa.table({
        "block": pa.repeat(texts["block"][0], len(terms.dictionary)), "term": terms.dictionary,
        "places": pa.ListArray.from_arrays(ends, pa.array(place, pa.int32())), "scores": pa.ListArray.from_arrays(ends, pa.array(score, pa.int32())),
    })
    return found.filter(pc.not_equal(found["term"], ""))


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``first, first + 1, ...`` of every range, one range after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


def _firsts(key: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])


def _block_search(k: int, most_hits: int = 1_000_000):
    """Scores a block's pages for each query and keeps the best ``k``; at most about ``most_hits`` matches are held at once."""
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        queries, texts = queries.combine_chunks(), rows.filter(pc.is_null(rows["term"])).combine_chunks()
        lists = rows.filter(pc.is_valid(rows["term"])).combine_chunks()
        found = [(np.zeros(0, np.int64),) * 4]
        if queries.num_rows and lists.num_rows:
            page, section, place = _places(texts)
            order = np.lexsort((pd.factorize(texts["name"].to_pandas(), sort=True)[0], place))
            texts, page, section, place = texts.take(order).combine_chunks(), page[order], section[order], place[order]
            found += _scored(queries, texts, lists, page, section, place, k, most_hits)
        query, row, best, score = map(np.concatenate, zip(*found))
        best = pa.array(best, mask=best < 0)
        return pa.table({
            "query_id": queries["query_id"].take(query), "page_id": texts["page_id"].take(row), "path": texts["name"].take(row), "score": score,
            "best_section_no": texts["section_no"].take(best), "best_section": texts["name"].take(best),
        })

    return search


def _scored(queries, texts, lists, page, section, place, k, most_hits):
    """Yields (query, page's row, best section's row or -1, score) of each query's best pages; ``texts`` are sorted by place."""
    # Terms' lists, from places to rows: texts that share a page and section number share a place.
    at, points = (pc.list_flatten(lists[c]).to_numpy() for c in ("places", "scores"))
    same = np.bincount(place)
    row, points = _ranges((np.cumsum(same) - same)[at], same[at]), np.repeat(points, same[at]).astype(np.int64)
    ends = np.r_[0, np.cumsum(same[at])][np.r_[0, np.cumsum(pc.list_value_length(lists["places"]).to_numpy())]]
    # The page's own rows come first among its texts.
    page_first, page_rows = np.searchsorted(page, np.arange(page[-1] + 1)), np.bincount(page[section < 0], minlength=page[-1] + 1)
    size = pc.list_value_length(texts["fields"]).to_numpy()
    first_field, fields = (np.cumsum(size) - size), pc.list_flatten(texts["fields"])
    paths, seconds = (fields.take(first_field + i).to_pylist() for i in (0, 1))  # second: a page's title, a section's content
    phrases, terms = queries["phrase"].to_pylist(), pc.list_value_length(queries["terms"]).to_numpy()
    of = np.repeat(np.arange(len(terms)), terms)
    term = pc.index_in(pc.list_flatten(queries["terms"]), value_set=lists["term"].combine_chunks()).fill_null(-1).to_numpy()
    of, term = of[term >= 0], term[term >= 0]
    hits = np.bincount(of, ends[term + 1] - ends[term], minlength=len(terms))
    turn = (np.cumsum(hits) // most_hits)[of]
    for begin, end in zip(_firsts(turn), [*_firsts(turn)[1:], len(turn)]):
        lot, lot_term = of[begin:end], term[begin:end]
        n = ends[lot_term + 1] - ends[lot_term]
        hit = _ranges(ends[lot_term], n)
        key = np.repeat(lot, n) * len(page) + row[hit]
        order = np.argsort(key, kind="stable")
        first = _firsts(key[order])
        matched, score = np.diff(np.r_[first, len(key)]), np.add.reduceat(points[hit][order], first)
        q, r = np.divmod(key[order][first], len(page))
        # All terms of a phrase but its first and last must be whole words of a text that holds it.
        own, phrase = section[r] < 0, np.zeros(len(r), bool)
        look = np.flatnonzero(~own & (matched >= terms[q] - 2))
        phrase[look] = [phrases[a] in seconds[b] for a, b in zip(q[look].tolist(), r[look].tolist())]
        # Sections: capped field counts, +4 per matched term, +6 for the phrase in the body. Pages: +8 per matched term.
        score += np.where(own, 8 * matched, 4 * matched + 6 * phrase)
        group = _firsts(q * (page[-1] + 1) + page[r])
        own_score, own_matched = (np.maximum.reduceat(np.where(own, x, 0), group) for x in (score, matched))
        # The first of the highest sections.
        top = np.maximum.reduceat(np.where(own, -1, score * len(r) + len(r) - 1 - np.arange(len(r))), group)
        best = np.where(top < 0, -1, len(r) - 1 - top % len(r))
        total = own_score + np.where(top < 0, 0, top // len(r))
        rows = page_rows[page[r[group]]]
        g, page_row = np.repeat(np.arange(len(group)), rows), _ranges(page_first[page[r[group]]], rows)
        query, bonus = q[group][g], np.where((best >= 0) & phrase[best], 4, 0)[g]
        look = np.flatnonzero(own_matched[g] >= terms[query] - 2)
        held = np.array([12 if phrases[a] in seconds[b] else 8 if phrases[a] in paths[b] else 0
                         for a, b in zip(query[look].tolist(), page_row[look].tolist())], np.int64)
        bonus[look] = np.where(held > 0, held, bonus[look])
        total = total[g] + bonus
        order = np.lexsort((page_row, -total, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
        yield query[order], page_row[order], np.where(best < 0, -1, r[best])[g][order], total[order]


def search_index(queries: DataFrame, folder: str, k: int = 5, query_rows: int = 50_000) -> DataFrame:
    """Ranked pages per query with each page's best section (at most ``min(k, 25)`` hits), from a stored index.

    Every block of pages meets every lot of about ``query_rows`` queries in one task's work, which returns
    each query's best pages of the block.
    """
    spark, k = queries.sparkSession, min(k, MAX_HITS)
    layout, texts = spark.read.parquet(f"{folder}/layout").first(), spark.read.parquet(f"{folder}/texts")
    q = queries.select("query_id", F.array_distinct(tokens(F.col("query_text"))).alias("terms"))
    q = q.where(F.size("terms") > 0).withColumn("phrase", F.array_join("terms", " "))
    lots = max(1, math.ceil(q.count() / query_rows))
    wanted = [r[0] for r in q.select(F.explode("terms").alias("term")).select(_bucket(F.col("term"), layout.buckets)).distinct().collect()]
    postings = spark.read.schema("block int, term string, places array<int>, scores array<int>, bucket int").parquet(f"{folder}/postings")
    rows = postings.where(F.col("bucket").isin(wanted)).drop("bucket").unionByName(
        texts.withColumn("block", _bucket(F.col("page_id"), layout.blocks)), allowMissingColumns=True)
    rows = rows.withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    q = q.withColumn("lot", _bucket(F.col("query_id"), lots)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(layout.blocks - 1))))
    ids = [frame.schema[c].dataType.simpleString() for frame, c in ((q, "query_id"), (texts, "page_id"))]
    hits = q.groupBy("block", "lot").cogroup(rows.groupBy("block", "lot")).applyInArrow(
        _block_search(k), f"query_id {ids[0]}, page_id {ids[1]}, path string, score long, best_section_no int, best_section string")
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("page_id"), F.col("path"))
    top = hits.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("query_id", F.col("rank").cast("int").alias("rank"), "page_id", "path", "score", "best_section_no", "best_section")


def keyword_search(queries: DataFrame, pages: DataFrame, sections: DataFrame, k: int = 5) -> DataFrame:
    """:func:`search_index` over an index made for this search."""
    folder = checkpoint_path(queries.sparkSession, "page-index")
    write_index(pages, sections, folder)
    return search_index(queries, folder, k)

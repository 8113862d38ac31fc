"""Markdown sections and keyword ranking on small made-up pages."""

from __future__ import annotations

import random
import re

from voxframe.operators import docsearch as D


def test_split_sections_front_matter_preamble_and_levels(spark):
    text = "---\ntitle: Guide\n---\nIntro line\n# Setup\nInstall it\n## Keys\nUse a key\n"
    df = spark.createDataFrame([(1, text), (2, "no headings here")], "doc_id long, text string")
    rows = sorted((r.doc_id, r.section_no, r.title, r.slug, r.level, r.content, r.page_title)
                  for r in D.split_sections(df).collect())
    assert rows == [
        (1, 0, "Overview", "overview", 0, "Intro line", "Guide"),
        (1, 1, "Setup", "setup", 1, "Install it", "Guide"),
        (1, 2, "Keys", "keys", 2, "Use a key", "Guide"),
        (2, 0, "Overview", "overview", 0, "no headings here", "2"),
    ]


def test_keyword_search_weights_title_and_phrase(spark):
    pages = spark.createDataFrame(
        [(1, "/docs/webhooks", "Webhooks"), (2, "/docs/campaigns", "Campaigns"), (3, "/docs/other", "Other")],
        "page_id long, path string, title string")
    sections = spark.createDataFrame(
        [(1, 0, "Overview", "Send webhooks after each call."), (2, 0, "Overview", "Retry webhooks for campaigns."),
         (3, 0, "Overview", "Nothing relevant.")],
        "page_id long, section_no int, title string, content string")
    queries = spark.createDataFrame([(7, "How do I retry webhooks?")], "query_id long, query_text string")
    rows = [(r.page_id, r.score) for r in D.keyword_search(queries, pages, sections).orderBy("rank").collect()]
    # Page 1: title 10 + path 6 + 8 for one matched term, plus its section (1 + 4) -> 29.
    # Page 2: no page field matches; section (1 + 1) + 2 x 4 + phrase 6 = 16, plus 4 for the
    # phrase in its best section -> 20.
    assert rows == [(1, 29), (2, 20)]


def _words(text):
    return [w for w in re.findall("[a-z0-9_]+", (text or "").lower()) if len(w) >= 2 and w not in D.STOP_WORDS]


def _plain_search(queries, pages, sections, k):
    """The ranking by plain loops over every query, page and section."""
    def points(term, texts):
        return sum(weight * min(_words(text).count(term), cap) for text, weight, cap in texts)

    out = []
    for query_id, text in queries:
        terms = list(dict.fromkeys(_words(text)))
        phrase, found = " ".join(terms), []
        for page_id, path, title in pages:
            got = [p for t in terms if (p := points(t, [(path, 6, 3), (title, 10, 2)]))]
            score, best = sum(got) + 8 * len(got), None
            for _, number, name, content in sorted(s for s in sections if s[0] == page_id):
                hit = [p for t in terms if (p := points(t, [(name, 7, 2), (content, 1, 4)]))]
                held = phrase in " ".join(_words(content))
                if hit and (best is None or sum(hit) + 4 * len(hit) + 6 * held > best[0]):
                    best = (sum(hit) + 4 * len(hit) + 6 * held, number, name, held)
            if got or best:
                score += best[0] if best else 0
                score += 12 if phrase in " ".join(_words(title)) else 8 if phrase in " ".join(_words(path)) else 4 if best and best[3] else 0
                found.append((-score, page_id, path, *(best[1:3] if best else (None, None))))
        out += [(query_id, rank, page_id, path, -score, *best) for rank, (score, page_id, path, *best) in enumerate(sorted(found)[:k], 1)]
    return out


def _made_up_site(spark):
    """Pages, sections and queries of a few made-up words, some of which are parts of others."""
    rng = random.Random(5)
    some = lambda least, most: " ".join(rng.choice(["call", "calls", "recall", "hook", "webhook", "retry", "the", "plan", "x"]) for _ in range(rng.randint(least, most)))
    pages = [(i, f"/{some(0, 2)}".replace(" ", "/"), some(0, 3)) for i in range(60)]
    sections = [(i, n, some(0, 2), some(0, 12)) for i in range(3, 63) for n in range(rng.randint(0, 4))]
    queries = [(i, some(1, 4)) for i in range(40)]
    frames = (spark.createDataFrame(queries, "query_id long, query_text string"), spark.createDataFrame(pages, "page_id long, path string, title string"),
              spark.createDataFrame(sections, "page_id long, section_no int, title string, content string"))
    return (queries, pages, sections), frames


def test_keyword_search_matches_plain_loops(spark):
    rows, frames = _made_up_site(spark)
    assert sorted(map(tuple, D.keyword_search(*frames, 7).collect())) == _plain_search(*rows, 7)


def test_search_index_in_many_blocks_and_lots(spark, tmp_path):
    rows, (queries, pages, sections) = _made_up_site(spark)
    D.write_index(pages, sections, str(tmp_path / "index"), buckets=3, block_chars=800)
    found = D.search_index(queries, str(tmp_path / "index"), 7, query_rows=15)
    assert sorted(map(tuple, found.collect())) == _plain_search(*rows, 7)


def test_keyword_search_shuffles_no_pairs_of_a_query_and_a_text(spark, capsys):
    _, frames = _made_up_site(spark)
    D.keyword_search(*frames).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Join" not in plan

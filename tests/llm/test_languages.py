"""Language identification on held-out documents and against plain sets; small rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from voxframe.llm import jobs, languages

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred string"  # the last two clash with results' names


def test_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf_dir).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 100 and np.mean([r.lang_pred == r.lang for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def words(seed: int, syllables: str, n: int) -> str:
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(syllables.split(), r.integers(1, 4))) for _ in range(n))


SOUNDS = {"x": "ba lo mi tra", "y": "ši ko žu lo", "z": "日 本 語 文 字"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, words(i, SOUNDS[lang], 50), lang, "s", None) for i, lang in enumerate("xyz" * 20)]
    return spark.createDataFrame([*rows, (90, None, "x", None, None), (91, words(1, SOUNDS["x"], 5), None, None, None)], SCHEMA)


def test_filters_hold_the_languages_ngrams(docs):
    """Counts equal those of plain sets: the filters miss nothing, and hit little by chance."""
    model = languages.fit(docs, foreign=0)
    own = {lang: set() for lang in model.languages}
    for row in docs.where("text is not null and lang is not null").collect():
        own[row.lang] |= grams(row.text)
    texts = [words(99, SOUNDS["x"], 30), words(98, SOUNDS["y"], 30) + "!!  7 " + words(97, SOUNDS["z"], 9), "", None]
    hits, total = model.hits(pa.array(texts))
    for text, found, n in zip(texts, hits, total):
        parts = grams(text or "", every=True)
        assert n == len(parts)
        for lang, count in zip(model.languages, found):
            exact = sum(p in own[lang] for p in parts)
            assert exact <= count <= exact + 0.01 * len(parts)


def grams(text: str, every: bool = False):
    data = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in f" {text.lower()} ".encode())
    found = [data[i : i + n] for n in languages.SIZES for i in range(len(data) - n + 1)]
    found = [g for g in found if b"  " not in g]
    return found if every else set(found)


def test_odd_texts(spark, docs):
    model = languages.fit(docs)
    rows = [(1, None), (2, ""), (3, "12 §§ 3"), (4, "LOMI ba"), (5, "日本"), (6, "qqq"), (6, "qqq"), (7, words(3, SOUNDS["y"], 200_000)), (None, "mi")]
    table = spark.createDataFrame([(i, t, None, "s", "p") for i, t in rows], SCHEMA)
    found = languages.identify(table, model)
    assert set(found.columns) == set(table.columns)
    got = [(r.doc_id, r.lang_pred, r.score > 0) for r in found.collect()]
    assert got == [(1, "und", False), (2, "und", False), (3, "und", False), (4, "x", True), (5, "z", True), (6, "x", False),
                   (6, "x", False), (7, "y", True), (None, "x", True)]
    nothing = languages.fit(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(table, nothing).collect()} == {"und"}
    assert languages.identify(table.limit(0), model).count() == 0


def test_more_languages_than_bits(spark):
    """Seventy languages take two tables of masks."""
    letters = [chr(0x4E00 + 40 * i) for i in range(70)]
    rows = [(i, f"{c}{c} {c} {c}{c}{c}", f"l{i:02}", None, None) for i, c in enumerate(letters)]
    table = spark.createDataFrame(rows, SCHEMA)
    model = languages.fit(table, rows=1 << 14)
    assert model.tables.shape[0] == 2
    assert all(r.lang == r.lang_pred for r in languages.identify(table, model).collect())

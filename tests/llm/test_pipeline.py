"""All stages of the corpus pipeline on small tables; texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id long"  # the last clashes with a result's name


def prose(seed: int, n: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice([f"word{i}" for i in range(400)], n))


@pytest.fixture(params=["odd", "empty"])
def folder(request, spark, tmp_path):
    """Documents with nulls, blanks, copies, near copies, a made-up credential and a long text; or none."""
    texts = [prose(i) for i in range(20)]
    texts += [texts[0], texts[1].replace(" ", "  \n"), prose(2) + " end", None, None, "", " ", "word " * 60_000,
              "password=abcdef0123456789 " + prose(90), prose(91) + " awful"]
    rows = [(i, t, "en", None, len(t) if t else None, None) for i, t in enumerate(texts)] + [(3, "another text of a repeated id", None, None, None, None)]
    docs = spark.createDataFrame(rows if request.param == "odd" else [], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i == 29)) for i in range(30)] if request.param == "odd" else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path), request.param


def test_stages(spark, folder):
    path, kind = folder
    docs, kept = spark.read.parquet(f"{path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, path)
        assert found.columns == docs.columns
        found.write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    pieces = corpus_pipeline.run(spark, path).collect()
    if kind == "empty":
        assert not pieces and not any(kept.values())
        return
    assert set(range(29)) <= set(kept["toxicity"])
    # Nulls and the empty text are equal; a blank one is not empty.
    assert set(kept["toxicity"]) - set(kept["exact copies"]) == {20, 21, 24, 25}
    assert len(set(kept["near copies"]) & {2, 22}) == 1
    assert set(kept["secrets"]) == set(kept["near copies"]) and kept["secrets"][28].startswith("[secret] word")
    assert {p.doc_id for p in pieces} == set(kept["secrets"])

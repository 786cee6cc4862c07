"""Every stage of the corpus pipeline takes tables with more columns, odd rows or no rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [f"word{i}" for i in range(400)]
TEXTS = [" ".join(WORDS[i:i + 40]) for i in range(0, 360, 30)]


@pytest.fixture
def docs(docs_of):
    return docs_of([*TEXTS, TEXTS[0], "", None, "x" * 100_000])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_more_columns_pass_through(spark, docs, tmp_path, name, stage):
    more = {"a.b": F.lit(1), "pieces": F.lit("mine"), "tags": F.create_map(F.lit("k"), F.col("doc_id")), "row": F.lit(2),
            "text_key": F.lit(3), "size": F.lit(4), "copies": F.lit(5), "blob": F.lit(6)}
    wide = docs.withColumns(more)
    plain = stage(spark, docs, "").select("doc_id")
    got = stage(spark, wide, "")
    got.write.parquet(str(tmp_path / "out"))
    assert set(more) <= set(got.columns)
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == sorted(r.doc_id for r in plain.collect())


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_no_rows(spark, docs_of, name, stage):
    assert stage(spark, docs_of([]), "").count() == 0

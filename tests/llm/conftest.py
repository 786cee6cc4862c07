"""Small document tables for the text operators."""

from __future__ import annotations

import pytest

DOC = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, ids counted from 0; or from (id, text) pairs."""
    def make(rows, source="web"):
        pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in pairs], DOC)
    return make

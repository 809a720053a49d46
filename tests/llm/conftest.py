"""Builders of small tables for the corpus-preparation tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, lang) rows."""
    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else "en", "made", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS)
    return make

"""The jobs over whole tables, on small ones with odd rows."""

import os
import zlib

import pytest

from blotter.llm import queries


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_held_out_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = {r.doc_id: r.quality for r in queries.table(spark, folder, "labels").collect()}
    rows = [r for r in queries.scored_documents(spark, folder).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    assert sum(r.predicted == labels[r.doc_id] for r in rows) >= 0.9 * len(rows)


def test_pages_by_rule(spark, small):
    pages = queries.judged_pages(spark, small).collect()
    assert len(pages) == queries.table(spark, small, "pages").count()
    assert all(p.verdict == "block" for p in pages if p.rule in ("com/de/", "example.org/es/", "example.org/en/1"))

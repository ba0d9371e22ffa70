"""Jobs over the given tables: columns, folds and the whole pipeline."""

import os
from zlib import crc32

import pytest

import corpus_pipeline
from starloom.llm import jobs


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    ("job", "folds", "held_out", "threshold"), [(jobs.toxicity_report, 3, 1, 0.7), (jobs.quality_report, 5, 0, 0.3)]
)
def test_reports_hold_out_their_fold(spark, source, job, folds, held_out, threshold):
    rows = job(spark, source).collect()
    assert len({r.doc_id for r in rows}) == len(rows) == jobs.read_table(spark, source, "documents").count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == held_out) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= threshold) for r in rows)


def test_changed_documents_fail_their_proof(spark, source):
    texts = {r.doc_id: r.text for r in jobs.read_table(spark, source, "documents").collect()}
    found = jobs.document_manifest(spark, source).collect()
    assert len(found) == len(texts) and len({r.root for r in found}) == 1
    for r in found:
        changed = crc32(str(r.doc_id).encode()) % 3 == 0 and any("A" <= c <= "Z" for c in texts[r.doc_id] or "")
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_pipeline_packs_what_each_stage_keeps(spark, source):
    docs = jobs.read_table(spark, source, "documents")
    sizes = [docs.count()]
    for name, function in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stage(function(spark, docs, source), "kept")
        assert docs.columns == corpus_pipeline.COLUMNS, name
        sizes.append(docs.count())
    # Line removal drops no document, mixing only adds copies.
    assert sizes[0] > sizes[1] == sizes[2] >= sizes[3] <= sizes[4]
    placed = corpus_pipeline.run(spark, source).toPandas()
    assert set(placed.doc_id) == {r.doc_id for r in docs.collect()}
    ends = placed.sort_values("offset").groupby("sequence_id")
    assert (ends.length.sum() <= jobs.SEQUENCE_TOKENS).all()
    assert (ends.length.sum() == ends.apply(lambda g: (g.offset + g.length).max())).all()

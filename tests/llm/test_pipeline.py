import os

import corpus_pipeline


def test_stages_keep_clean_documents_and_encode_them(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = corpus_pipeline.table(spark, folder, "documents")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert 0.5 * before.count() < len(rows) == len({r.doc_id for r in rows})
    assert all(r.decodes_exactly and r.n_tokens == len(r.token_ids) > 50 for r in rows)


def test_empty_documents_pass_all_stages(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = corpus_pipeline.table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "empty")
    assert docs.count() == 0


def test_documents_without_id_and_repeated_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = corpus_pipeline.table(spark, folder, "documents")
    a, b = (r.asDict() for r in corpus_pipeline.keep_one_of_each_group(spark, docs, folder).orderBy("doc_id").limit(2).collect())
    rows = spark.createDataFrame([a, a, a, b | {"doc_id": None}], docs.schema)
    kept = corpus_pipeline.keep_one_of_each_group(spark, rows, folder).collect()
    assert sorted((r.doc_id is None, r.text) for r in kept) == [(False, a["text"]), (True, b["text"])]


def test_groups_are_found_without_broadcast(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    kept = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.table(spark, folder, "documents"), folder)
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()


def test_stages_keep_columns_of_any_name_and_odd_texts(spark, data_dir):
    """Columns named like measures stay as they are, also beside NULL, empty and very long texts."""
    folder = os.path.join(data_dir, "sf0.001")
    docs = corpus_pipeline.table(spark, folder, "documents")
    own = {"n_words": 1, "script": "x", "leaks": "y", "spans": "z", "kept": False, "Token_Ids": 5}
    good = corpus_pipeline.keep_good_prose(spark, docs, folder).orderBy("doc_id").first()
    texts = [good.text, None, "", " ".join([good.text] * 3000)]
    rows = [good.asDict() | own | {"doc_id": k, "text": t} for k, t in enumerate(texts)]
    extra = ", n_words int, script string, leaks string, spans string, kept boolean, Token_Ids int"
    made = spark.createDataFrame(rows, docs.schema.toDDL() + extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, made, folder)
        assert kept.columns == made.columns
        found = {r.doc_id: r for r in kept.collect()}
        assert found[0].asDict() == rows[0] | {"n_chars": found[0].n_chars}, name
    assert {r.doc_id for r in corpus_pipeline.encode(spark, made, folder).collect()} == set(range(4))


def test_report_follows_each_stage(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = corpus_pipeline.report(spark, folder).collect()
    by_stage = {}
    for r in rows:
        by_stage[r.step] = by_stage.get(r.step, 0) + r.rows
    counts = [n for _, n in sorted(by_stage.items())]
    assert counts == sorted(counts, reverse=True) and counts[0] == corpus_pipeline.table(spark, folder, "documents").count()
    assert all(0 < r.kept <= 1 and (r.tokens if r.stage == "encoding" else r.characters) >= 0 for r in rows)

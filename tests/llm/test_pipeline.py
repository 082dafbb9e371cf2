"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from renewcast.llm.corpus import SCHEMAS, read_corpus_table
from renewcast.sources.storage import create_local_dataframe, write_table
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import assert_same_rows


def test_each_stage_transforms_previous_stage_output(spark, tables, tmp_path):
    sample_df, labels_df = (
        read_corpus_table(spark, tables, table) for table in ("documents", "labels")
    )
    high_quality_text = (
        sample_df.join(labels_df.filter("quality = 1"), "doc_id")
        .orderBy("n_chars")
        .tail(1)[0]
        .text
    )
    one_line = " ".join(high_quality_text.split())
    extra_rows = [
        (7001, high_quality_text),
        (7002, one_line),
        (7003, f"{one_line} more"),
        *EDGE_CASE_ROWS,
    ]
    extra_df = create_local_dataframe(
        spark, [(*row, None, None, None) for row in extra_rows], SCHEMAS["documents"]
    )
    write_table(labels_df, f"{tmp_path}/labels.parquet")
    docs_df = write_table(sample_df.union(extra_df), f"{tmp_path}/documents.parquet")

    snapshots = [{row.doc_id: row for row in docs_df.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == sample_df.dtypes
        docs_df = write_table(
            stage(spark, docs_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        snapshots.append({row.doc_id: row for row in docs_df.collect()})
    raw, filtered, line_deduped, near_deduped, mixed, packed = snapshots

    confusion_matrix = Counter(
        (row.quality, row.doc_id in filtered) for row in labels_df.collect()
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 0.05 * confusion_matrix.total()
    )
    assert 9000 not in filtered and 7001 in filtered.keys() - line_deduped.keys()
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert {7002, 7003} <= line_deduped.keys() and 7003 not in near_deduped
    assert (
        raw.keys()
        > filtered.keys()
        > line_deduped.keys()
        > near_deduped.keys()
        > mixed.keys()
        == packed.keys()
    )
    assert len(mixed) > len(near_deduped) / 2
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), docs_df)


def test_stages_preserve_schema_for_edge_case_and_empty_inputs(spark, tables):
    schema = f"{SCHEMAS['documents']}, kept string, removed string, position string, row string"
    rows = [(*row, None, None, None, *["mine"] * 4) for row in EDGE_CASE_ROWS]
    for docs_df in (
        create_local_dataframe(spark, rows, schema),
        create_local_dataframe(spark, [], schema),
    ):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result_df = stage(spark, docs_df, tables)
            assert result_df.dtypes == docs_df.dtypes
            assert all(row[-4:] == ("mine",) * 4 for row in result_df.collect())
        assert (
            corpus_pipeline.pack(spark, docs_df, tables).filter("start = 0").count()
            == docs_df.count()
        )


def test_line_dedup_uses_one_python_worker_per_task(spark, tables, capsys):
    rows = [(i, "first line\nsecond line\n", None, None, None) for i in range(3)]
    docs_df = create_local_dataframe(spark, rows, SCHEMAS["documents"])
    deduped_df = corpus_pipeline.dedup_lines(spark, docs_df, tables)
    deduped_df.explain()
    assert capsys.readouterr().out.count("EvalPython") == 1
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[0][:2]])

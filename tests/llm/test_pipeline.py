"""Test each stage on edge-case documents and the full pipeline on synthetic data."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import (
    make_documents,
    replace_words,
    make_edge_case_documents,
    generate_text,
)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_returns_subset_of_input(
    spark, frame_of, name, stage
):
    docs = frame_of(make_edge_case_documents())
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    modified_cols = ["text", "n_chars"] if name == "line_dedup" else []
    assert (
        set()
        < set(result.drop(*modified_cols).collect())
        <= set(docs.drop(*modified_cols).collect())
    )
    assert result.filter("n_chars != length(text)").isEmpty()


def test_pipeline_applies_every_stage(spark, folder_with):
    banner = "a made-up banner of six words"
    clean_docs = [
        (doc_id, f"{banner}\n{generate_text(doc_id, 100)}") for doc_id in range(20)
    ]
    bad_docs = [
        (20, "spam " * 99),
        (21, "too short"),
        (22, replace_words(generate_text(5, 100), 0, 1)),
    ]
    chunks = corpus_pipeline.run(
        spark, folder_with(documents=make_documents(clean_docs + bad_docs))
    ).collect()
    sizes = {chunk.doc_id: chunk.size for chunk in chunks}
    assert sizes == {0: 106, **dict.fromkeys(range(1, 20), 100)}
    assert len(chunks) == 30
    assert max(Counter((chunk.doc_id, chunk.bin_id) for chunk in chunks).values()) == 1


def test_empty_input_returns_empty_output(spark, folder_with):
    assert corpus_pipeline.run(
        spark, folder_with(documents=make_documents([]))
    ).isEmpty()


def test_cli_writes_packed_sequences(spark, folder_with, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _name: spark)
    texts = [generate_text(i, 100) for i in range(4)]
    output_dir = str(tmp_path / "sequences")
    corpus_pipeline.main(
        [folder_with(documents=make_documents(list(enumerate(texts)))), output_dir]
    )
    packed_texts = [
        text for row in spark.read.parquet(output_dir).collect() for text in row.texts
    ]
    assert (len(packed_texts), set(packed_texts)) == (6, set(texts))


def test_failed_run_resumes_unless_input_changed(
    spark, folder_with, tmp_path, monkeypatch
):
    data_dir = folder_with(documents=make_documents([(1, "one"), (2, "two")]))
    started_stages = []

    def run_with_filters(*conditions):
        def make_stage(index):
            def filter_docs(_spark, docs, _data_dir):
                started_stages.append(index)
                return docs.filter(conditions[index])

            return f"stage{index}", filter_docs

        monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(0), make_stage(1)])
        final_df = corpus_pipeline.run_stages(spark, data_dir, str(tmp_path))[-1]
        return sorted(row.doc_id for row in final_df.collect())

    with pytest.raises(PySparkException, match="stopped"):
        run_with_filters("doc_id > 1", "assert_true(doc_id < 0, 'stopped') IS NULL")
    assert (run_with_filters("doc_id > 1", "true"), started_stages) == ([2], [0, 1, 1])
    pq.write_table(
        make_documents([(3, "three")]), f"{data_dir}/documents.parquet/later.parquet"
    )
    assert (run_with_filters("doc_id > 1", "true"), started_stages) == (
        [2, 3],
        [0, 1, 1, 0, 1],
    )

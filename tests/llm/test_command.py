"""Tests for running individual operators from the command line."""

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from reelrank.llm import __main__ as command
from tests.llm.corpus import make_documents, generate_text


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda _name: spark)


def test_result_is_written_and_never_overwritten(spark, folder_with, tmp_path):
    input_dir = folder_with(
        documents=make_documents([(1, generate_text(1, 80)), (2, "too short")])
    )
    output_dir = str(tmp_path / "verdicts")
    command.main(["quality_rules", input_dir, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        command.main(["quality_rules", input_dir, output_dir])
    result = spark.read.parquet(output_dir).select("doc_id", "kept")
    assert dict(result.collect()) == {1: True, 2: False}


def test_url_filter_trains_on_provided_examples(spark, folder_with, tmp_path):
    # These URLs are synthetic.
    urls = ["https://casino.example.net/", "https://garden.example.net/"]
    output_dir = tmp_path / "urls"
    input_dir = folder_with(
        pages=pa.table({"page_id": [1, 2], "url": urls}),
        examples=pa.table({"url": urls, "blocked": [True, False]}),
    )
    command.main(
        [
            "url_filter",
            input_dir,
            str(output_dir),
            "--examples",
            f"{input_dir}/examples.parquet",
        ]
    )
    result = spark.read.parquet(str(output_dir)).select("page_id", "verdict")
    assert dict(result.collect()) == {1: "block", 2: "allow"}

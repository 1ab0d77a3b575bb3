"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input> <output>

Each stage takes the session, the previous stage's output, and the input directory. All stages
except the last preserve their input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, length

from reelrank.llm.line_dedup import drop_shared_lines
from reelrank.llm.mixing import cyclic_weights, mix_sources
from reelrank.llm.near_dedup import drop_near_duplicates
from reelrank.llm.packing import pack_documents, build_packed_sequences
from reelrank.llm.plans import read_corpus_table
from reelrank.llm.quality import filter_by_quality
from reelrank.session import build_session
from reelrank.sources.scratch import materialize_result, scratch_scope
from reelrank.sources.versions import (
    FULL,
    list_committed_versions,
    get_latest_version_number,
    new_version_path,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short (including null text), repetitive or symbol-heavy."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document. Documents left empty are retained."""
    deduped_df = drop_shared_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 3:1:2 to 150% of the word count, using each row up to twice."""
    return mix_sources(docs, cyclic_weights(docs))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-word sequences, with duplicates in separate sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the chunk-to-sequence assignments."""
    return run_stages(spark, sf_dir)[-1]


def run_stages(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> list[DataFrame]:
    """Run the pipeline and return the output of each stage.

    Each output is written as Parquet to the shared checkpoint directory and read back, so losing
    an executor only reruns tasks of the current stage. If ``work_dir`` is set, outputs are written
    there and persist across applications: a rerun on the same files skips completed stages.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = []
    checkpoint = materialize_result
    if work_dir:
        checkpoint = partial(
            _load_or_compute, folder=f"{work_dir}/input-{_files_digest(docs)}"
        )
    for name, stage in STAGES:
        docs = checkpoint(spark, partial(stage, spark, docs, sf_dir), name)
        results.append(docs)
    return results


def _files_digest(df: DataFrame) -> str:
    """Return a digest that changes when an input file is added, removed or rewritten."""
    file_hash = expr("xxhash64(file_path, file_size, file_modification_time) AS file")
    file_hashes_df = df.select("_metadata.*").select(file_hash).distinct()
    return file_hashes_df.agg(F.hex(bit_xor("file"))).first()[0] or "empty"


def _load_or_compute(
    spark: SparkSession, work: Callable[[], DataFrame], name: str, folder: str
) -> DataFrame:
    """Load the committed result tagged ``name``, computing and writing it first if missing."""
    versions = list_committed_versions(spark, folder)
    path = next((version.path for version in versions if version.tag == name), None)
    if path is None:
        path = new_version_path(
            folder, get_latest_version_number(versions) + 1, FULL, name
        )
        with scratch_scope(spark):
            work().write.parquet(path)
    return spark.read.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the packed sequence texts to a new directory."""
    parser = argparse.ArgumentParser(
        description="From documents to packed training sequences."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work", help="folder that keeps each stage's result, to resume from"
    )
    args = parser.parse_args(argv)
    results = run_stages(build_session("corpus-pipeline"), args.input, args.work)
    for (name, _), result in zip(STAGES, results):
        print(f"{name}: {result.count():,} rows")
    *_, mixed_df, chunks_df = results
    build_packed_sequences(mixed_df, chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()

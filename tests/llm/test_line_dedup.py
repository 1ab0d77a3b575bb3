"""Test line deduplication against reference SQL, on full builds and after inserts and deletes."""

import numpy as np
import pytest
from pyspark.sql.functions import sha2

from reelrank.llm import plans
from reelrank.llm.arrays import mix64
from reelrank.llm.cuckoo import CuckooFilter
from reelrank.llm.line_dedup import LineIndex, LineSettings, drop_shared_lines
from tests.llm.corpus import run_reference_sql, make_documents
from tests.support import assert_same_rows, collect_sorted_rows


def test_plan_matches_reference_sql(spark, corpus, folder_with):
    result = plans.line_dedup(spark, folder_with(documents=corpus))
    assert_same_rows(result, run_reference_sql("line_dedup", documents=corpus))


def test_modifies_only_text_column(frame_of):
    docs = frame_of([(1, "A shared line"), (2, "own\n a SHARED line\n"), (3, None)])
    deduplicated = drop_shared_lines(docs)
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == [
        (1, "A shared line"),
        (2, "own\n"),
        (3, None),
    ]
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )


def test_incremental_updates_match_full_rebuild(spark, frame_of, tmp_path):
    def make_rows(*doc_ids):
        template = (
            "everybody's banner\nline of pair {0}\nline of triple {1}\nline of only {2}"
        )
        return [(n, template.format(n // 2, n // 3, n)) for n in doc_ids]

    def assert_matches_reference(index, rows):
        deduplicated = index.dedup(frame_of(rows)).withColumn(
            "kept_sha256", sha2("text", 256)
        )
        expected = run_reference_sql("line_dedup", documents=make_documents(rows))
        assert_same_rows(deduplicated.select(expected.column_names), expected)

    initial_index = LineIndex.build(
        frame_of(make_rows(8, 9, 10)), LineSettings(buckets=4, task_probes=20)
    )
    resized_index = initial_index.insert(frame_of(make_rows(*range(2, 40))))
    assert resized_index.shards > initial_index.shards
    index = resized_index.insert(frame_of(make_rows(0, 1, 1, 9)))
    assert_matches_reference(index, make_rows(*range(40)))

    index.save(str(tmp_path))
    index = LineIndex.load(spark, str(tmp_path)).delete(
        frame_of(make_rows(*range(0, 40, 2), 99))
    )
    assert_matches_reference(index, make_rows(*range(1, 40, 2)))
    filter_bytes = b"".join(row.filter for row in index.filters.collect())
    assert (
        np.count_nonzero(np.frombuffer(filter_bytes, np.uint16)) == index.shared.count()
    )


def test_delete_preserves_existing_files_and_is_reversible(frame_of):
    first_doc, second_doc = (
        frame_of([(doc_id, "everybody's banner")]) for doc_id in (1, 2)
    )
    index = LineIndex.build(first_doc.union(second_doc))
    after_delete = index.delete(first_doc)
    assert set(index.holders.inputFiles()) < set(after_delete.holders.inputFiles())
    assert after_delete.dedup(second_doc).first().text == "everybody's banner"
    assert after_delete.insert(first_doc).dedup(second_doc).first().text == ""


@pytest.mark.parametrize("members", [0, 900, 1200])
def test_cuckoo_filter_has_no_false_negatives_even_over_capacity(members):
    hashes = mix64(np.arange(members + 50_000)).view(np.int64)
    retained, removed, non_members = np.split(hashes, [members // 2, members])
    cuckoo = CuckooFilter(256)
    cuckoo.add(hashes[:members])
    cuckoo = CuckooFilter(256, cuckoo.to_bytes())
    assert cuckoo.contains(hashes[:members]).all()
    assert cuckoo.contains(non_members).mean() < 1e-3
    cuckoo.remove(removed)
    assert cuckoo.contains(retained).all()
    cuckoo.remove(retained)
    assert cuckoo.to_bytes() == CuckooFilter(256).to_bytes()

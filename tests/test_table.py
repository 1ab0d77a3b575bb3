"""Tests for keyed tables: upserts, tags, snapshots, failed writes and compaction."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelrank.session import overridden
from reelrank.sources.table import Table
from tests.support import collect_sorted_rows, make_failing_df

SCHEMA = "id string, amount bigint"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(frame(("a", 1), ("b", 2)), "start")
    return table


def test_new_table_is_empty_with_declared_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path / "absent"), SCHEMA, ["id"])
    assert table.read().columns == ["id", "amount"]
    assert collect_sorted_rows(table.read()) == []
    assert table.version() == 0


def test_upsert_updates_inserts_and_preserves_unmatched_rows(table, frame):
    table.upsert(frame(("b", 20), ("c", 30)))
    table.upsert(frame(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 20), ("c", 3)]


def test_upsert_supports_schema_evolution(table, frame):
    table.upsert(frame(("b", 20)).withColumn("origin", lit("web")))
    table.upsert(frame(("c", 30)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, None),
        ("b", 20, "web"),
        ("c", 30, None),
    ]


def test_replace_overwrites_all_rows(table, frame):
    table.replace(frame(("z", 9)))
    assert collect_sorted_rows(table.read()) == [("z", 9)]


def test_rewrite_replaces_all_rows_for_given_keys(table, frame):
    table.upsert_and_rewrite(frame(("c", 3)), frame(("b", 0), ("c", 0)).select("id"))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 3)]


def test_rewrite_preserves_null_and_duplicate_keys_and_pending_upserts(
    table, frame, any_limits
):
    table.replace(frame((None, 0), ("a", 1), ("a", 1), ("b", 2), ("b", 2)))
    table.upsert(frame(("d", 4)))
    table.upsert_and_rewrite(
        frame(("b", 3)), frame(("b", 0), ("b", 0), (None, 0)).select("id")
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 0),
        ("a", 1),
        ("a", 1),
        ("b", 3),
        ("d", 4),
    ]


def test_tagged_write_is_idempotent(spark, tmp_path, frame):
    log_table = Table(spark, str(tmp_path), SCHEMA)
    for tag in ("first", "first", "second"):
        log_table.upsert(frame(("a", 1)), tag)
    assert collect_sorted_rows(log_table.read()) == [("a", 1), ("a", 1)]


def test_combine_merges_old_and_new_rows(spark, tmp_path, frame):
    def sum_amounts_by_id(df):
        return df.groupBy("id").agg(F.sum("amount").alias("amount"))

    totals_table = Table(spark, str(tmp_path), SCHEMA, ["id"], sum_amounts_by_id)
    for batch_df in (
        frame(("a", 1), ("b", 2)),
        frame(("a", 10)),
        frame(("a", 100), ("c", 3)),
    ):
        totals_table.upsert(batch_df)
    assert collect_sorted_rows(totals_table.read()) == [("a", 111), ("b", 2), ("c", 3)]


def test_previous_snapshots_remain_readable(table, frame):
    snapshot_df = table.read()
    table.replace(frame(("z", 9)))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(table.read(as_of="start"))
        == [("a", 1), ("b", 2)]
    )


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_failed_write_leaves_table_unchanged(table, frame, write):
    with pytest.raises(Exception, match="unreadable"):
        write(table, frame(("a", 7)).union(make_failing_df(frame(("b", 7)))), "run")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]
    write(table, frame(("a", 7), ("b", 7)), "run")
    assert collect_sorted_rows(table.read()) == [("a", 7), ("b", 7)]


def test_compaction_preserves_rows_tags_and_version(table, frame):
    table.upsert(frame(("b", 20)), "change")
    table.compact()
    assert (table.version(), len(table.superseded_paths())) == (2, 2)
    table.upsert(frame(("b", 0)), "change")
    table.upsert(frame(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 20), ("c", 3)]


def test_pending_upsert_threshold_triggers_compaction(spark, table, frame):
    with overridden(spark, {"spark.reelrank.pending_upserts": 2}):
        table.upsert(frame(("b", 20)))
        assert table.superseded_paths() == []
        table.upsert(frame(("c", 30)))
    assert len(table.superseded_paths()) == 3
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 20), ("c", 30)]


def test_rejects_invalid_and_unknown_tags(table, frame):
    with pytest.raises(ValueError, match="run name"):
        table.upsert(frame(("a", 1)), "../elsewhere")
    with pytest.raises(LookupError):
        table.written_by("never")

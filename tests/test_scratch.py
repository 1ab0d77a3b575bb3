"""Tests that scratch data uses the shared folder and cleanup removes only library-created paths."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from reelrank.session import overridden
from reelrank.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def shared_folder(spark, tmp_path):
    with overridden(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with overridden(spark, {CHECKPOINT_SETTING: tmp_path}):
            yield tmp_path


def test_materialize_writes_to_configured_folder(spark, shared_folder):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(str(shared_folder) in file for file in materialized_df.inputFiles())


def test_scratch_scope_removes_only_its_own_folders(spark, shared_folder):
    unrelated_folder = shared_folder / "someone-else"
    unrelated_folder.mkdir()
    with scratch_scope(spark):
        outer_folder = Path(create_scratch_folder(spark, "outer"))
        with pytest.raises(KeyError), scratch_scope(spark):
            create_scratch_folder(spark, "inner")
            raise KeyError
        assert set(shared_folder.iterdir()) == {unrelated_folder, outer_folder}
    assert list(shared_folder.iterdir()) == [unrelated_folder]


def test_cluster_without_checkpoint_dir_is_rejected():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(mock_spark, "anything")

"""Tests for scratch storage, staging and session defaults."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from triplake.workspace import materialize, scratch_folder, session_defaults, staged


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "step")


def test_staged_data_is_deleted_on_success_and_retained_on_failure(spark):
    with staged(spark.range(3)) as path:
        assert spark.read.parquet(path).count() == 3
    assert not Path(path).exists()

    with pytest.raises(OSError), staged(spark.range(3)) as path:
        raise OSError
    assert Path(path).exists()


def test_session_defaults_preserve_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, {user_key: "3", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None

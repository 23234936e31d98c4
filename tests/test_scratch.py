from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from policyloom.scratch import (
    checkpoint_and_count,
    create_scratch_folder,
    get_shared_folder,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_falls_back_to_local_folder_only_in_local_mode():
    assert Path(get_shared_folder(make_mock_session("local[4]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert (
        get_shared_folder(spark)
        in create_scratch_folder(spark, "trial")
        != create_scratch_folder(spark, "trial")
    )


@pytest.mark.parametrize(("rows", "greatest"), [(0, None), (5, 4)])
def test_checkpoint_counts_rows_and_avoids_recomputation(spark, rows, greatest):
    random_df = spark.range(rows).withColumn(
        "draw", expr("reflect('java.util.UUID', 'randomUUID')")
    )
    checkpoint = checkpoint_and_count(random_df, greatest=F.max("id"))
    assert (checkpoint.count, checkpoint.totals) == (rows, {"greatest": greatest})
    assert checkpoint.rows.collect() == checkpoint.rows.collect()

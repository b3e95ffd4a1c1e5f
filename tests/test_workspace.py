from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mergewright.errors import MergewrightError
from mergewright.session import spark_settings
from mergewright.workspace import materialize_with_metrics, get_shared_folder


def stub_session_without_checkpoint_dir(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materializes_intermediate_results_in_shared_folder(spark):
    materialized_df, metrics = materialize_with_metrics(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_local_mode_creates_shared_folder_once():
    session = stub_session_without_checkpoint_dir("local[2]")
    assert get_shared_folder(session) == get_shared_folder(session)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(MergewrightError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_session_without_checkpoint_dir(master))


def test_spark_settings_restores_original_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with spark_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "5"}
    ):
        assert spark.conf.get("spark.sql.pivotMaxValues") == "5"
    assert spark.conf.getAll == original_conf

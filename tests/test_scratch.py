from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from spokeline.graph.components import connected_components
from spokeline.graph.pagerank import pagerank
from spokeline.sources.scratch import materialize, scratch_scope, work_folder


def list_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_files = list_input_files(materialize(spark.range(3)))
    with scratch_scope():
        scoped_files = list_input_files(materialize(spark.range(3)))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir) for file in unscoped_files + scoped_files
    )
    assert all(file.exists() for file in unscoped_files)
    assert not any(file.exists() for file in scoped_files)


@pytest.mark.parametrize("algorithm", [connected_components, pagerank])
def test_graph_algorithm_retains_only_last_iteration_output(spark, algorithm):
    edges_df = spark.range(3, numPartitions=1).selectExpr(
        "id AS src", "id + 1 AS dst", "1 AS weight"
    )
    with scratch_scope() as scope:
        algorithm(edges_df)
        assert len(scope.folders) > 2
        assert [folder for folder in scope.folders if folder.exists()] == scope.folders[
            -1:
        ]


def test_work_folder_does_not_fall_back_to_local_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf = {"spark.sql.warehouse.dir": "file:/spark-warehouse"}
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(cluster_session, "job")

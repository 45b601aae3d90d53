from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from stationflow.storage import materialize, shared_root, temporary_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_folder_cleanup_preserves_other_data(spark):
    retained_df = materialize(spark.range(3), "kept")
    with temporary_folder(spark, "scratch") as temp_dir:
        materialize(spark.range(3), "numbers", temp_dir)
    assert not Path(temp_dir).exists()
    assert retained_df.count() == 3


def test_shared_root_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)

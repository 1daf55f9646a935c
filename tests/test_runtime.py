from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from cotista import runtime
from cotista.operators import components, correlation_join
from cotista.sources import archives, landing


def test_materialize_writes_to_checkpoint_dir(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    files = runtime.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in name for name in files)


def test_scratch_scope_deletes_only_data_materialized_inside_it(spark):
    unscoped_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope():
        files = runtime.materialize(spark.range(3)).inputFiles()
        paths = [Path(urlparse(name).path) for name in files]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "funds")
    results = runtime.run_concurrently(
        spark, lambda n: (n, context.getLocalProperty("team")), range(20)
    )
    assert results == [(n, "funds") for n in range(20)]


def test_executor_functions_unpickle_without_package_installed(tmp_path):
    pickled_functions = cloudpickle.dumps(
        [
            archives._read_file,
            archives._read_blocks_and_summary,
            landing._fetch_contents,
            correlation_join._assign_partition_cells,
            components._contract_partition,
        ]
    )
    script = "import pickle, sys; sys.modules['cotista'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
    )

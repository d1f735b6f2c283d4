import pickle
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from offspan import Dense, storage


def test_temporary_folder_uses_checkpoint_dir_and_cleans_up(spark):
    with storage.temporary_folder(spark, "work") as temp_dir:
        storage.write_bytes(spark, f"{temp_dir}/note", b"kept for a moment")
        assert temp_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert storage.read_bytes(spark, f"{temp_dir}/note") == b"kept for a moment"
    assert not Path(temp_dir).exists()


def test_cluster_session_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(session, "work")


def test_local_session_reuses_scratch_root_without_modifying_config():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
    )
    assert storage.new_scratch_path(session, "work").startswith(
        storage.get_scratch_root(session)
    )
    assert session.conf == {}


def test_kernels_run_on_workers_without_package_installed(tmp_path):
    layout = Dense(2)
    task = cloudpickle.dumps(lambda: layout.unit_rows(pa.array([[3.0, 4.0]])).tolist())
    worker_script = (
        "import pickle, sys; sys.modules['offspan'] = None; "
        "pickle.dump(pickle.load(sys.stdin.buffer)(), sys.stdout.buffer)"
    )
    result = subprocess.run(
        [sys.executable, "-c", worker_script],
        input=task,
        cwd=tmp_path,
        capture_output=True,
        timeout=120,
    )
    assert pickle.loads(result.stdout) == [[0.6, 0.8]]

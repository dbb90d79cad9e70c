from types import SimpleNamespace

import pytest

from dockflow.session import executor_cores, one_task_per_executor


def session(master, parallelism, executors, conf=None):
    """A stand-in for a session on a cluster with ``executors`` executors and the driver."""
    members = SimpleNamespace(size=lambda: executors + 1)
    return SimpleNamespace(sparkContext=SimpleNamespace(
        master=master, defaultParallelism=parallelism, getConf=lambda: conf or {},
        _jsc=SimpleNamespace(sc=lambda: SimpleNamespace(getExecutorMemoryStatus=lambda: members))))


@pytest.mark.parametrize("master, parallelism, executors, conf, cores", [
    ("local[8]", 8, 0, {"spark.executor.cores": "4"}, 1),
    ("local-cluster[3,2,3000]", 6, 3, None, 2),
    ("spark://host:7077", 2, 0, None, 1),
    ("spark://host:7077", 400, 3, {"spark.default.parallelism": "400"}, 1),
    ("yarn", 40, 10, {"spark.executor.cores": "4"}, 4),
])
def test_cores_of_one_executor(master, parallelism, executors, conf, cores):
    assert executor_cores(session(master, parallelism, executors, conf)) == cores


def test_a_local_session_runs_its_tasks_as_usual(spark):
    df = spark.range(3)
    assert one_task_per_executor(df) is df

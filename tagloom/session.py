"""Session helpers: a sensible local session and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: UTC wall clock, adaptive execution (runtime coalescing,
# size-checked broadcast and skew-join splitting) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tagloom") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session: the context's checkpoint dir, else the ``spark.checkpoint.dir``
    setting. Only a local-mode session without one gets a fresh folder of its own; a cluster
    session without a shared folder is an error, because a machine-local folder would not
    survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagloom-"))
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of one job under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), job, run_id or uuid.uuid4().hex[:12])


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a Python package importable on executors (``addPyFile`` of a zip of it), once per
    application. Defaults to this package; Python stages pickle functions by module name."""
    import shutil
    package_dir = os.path.abspath(package_dir or os.path.dirname(__file__))
    sc = spark.sparkContext
    key = (sc.applicationId, package_dir)
    if key in _SHIPPED:
        return
    staging = tempfile.mkdtemp(prefix="pyfiles-")
    base = os.path.join(staging, os.path.basename(package_dir))
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain local path (other paths unchanged)."""
    return path[len("file:"):] if path.startswith("file:") else path

"""Session settings the library relies on, and where it keeps restartable state.

Every job calls :func:`configure` on the session it is given. The settings are
runtime SQL confs, so they apply to a shared session without a restart.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs assume: UTC rendering of times, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting) and
# Arrow batches for the few pandas-backed steps.
_RUNTIME_CONFS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# The most bytes one task takes on: of table files, and of a shuffle. A task that aggregates or sorts readings
# needs up to 20 times that in memory. Lower settings of the session stay.
_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_UNITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# A shuffle starts with one partition for so many bytes of the table; small ones are joined up to the size above.
_TABLE_BYTES_PER_PARTITION = 4 << 20

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's executors.

    Jobs that run Python in tasks refer to functions of this package, so it is
    zipped and added to the application's Python files once. A package that is
    itself imported from an archive was shipped by whoever submitted the job.
    """
    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if sc.applicationId in _SHIPPED or not os.path.isdir(package_dir):
        return
    sc.addPyFile(package_archive(package_dir, tempfile.mkdtemp(prefix="tidewater-")))
    _SHIPPED.add(sc.applicationId)


def package_archive(package_dir: str, folder: str) -> str:
    """Zip the package into ``folder``, under its own name; returns the archive's path."""
    parent, name = os.path.split(package_dir)
    archive = os.path.join(folder, f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for top, dirs, files in os.walk(package_dir):
            dirs[:] = sorted(d for d in dirs if d != "__pycache__")
            for f in sorted(files):
                z.write(os.path.join(top, f), os.path.relpath(os.path.join(top, f), parent))
    return archive


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume, ship the package to the workers, return the session."""
    for key, value in _RUNTIME_CONFS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, most in _TASK_BYTES.items():
        if _bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, str(most))
    ship_package(spark)
    return spark


def _bytes(size: str) -> int:
    """Bytes of a setting such as ``64MB``, ``16m`` or ``1024``."""
    number, unit = re.fullmatch(r"(\d+)\s*([kmgtp]?)i?b?", size.strip().lower()).groups()
    return int(number) << _UNITS[unit]


def fit_partitions(spark: SparkSession, path: str) -> None:
    """Let shuffles start with enough partitions for the table at ``path``, so that a task's share stays the same as it grows.

    The number is only ever raised: jobs on smaller tables join small partitions up.
    """
    table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(table).getLength()
    now = int(spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if size > now * _TABLE_BYTES_PER_PARTITION:
        spark.conf.set(_INITIAL_PARTITIONS, str(-(-size // _TABLE_BYTES_PER_PARTITION)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Streaming checkpoints, lineage cuts and staged outputs live below it, so
    they survive the loss of any executor. In local mode, where every folder is
    shared, an unset setting means ``_checkpoints`` in the session's warehouse;
    on a cluster it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job below the checkpoint root.

    A fresh ``run_id`` gives a fresh folder; passing the id of an earlier run
    resumes it (its checkpoints and outputs are kept there).
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/{job}/{run_id}"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")

"""Session settings and shared-storage locations.

Jobs that write state (quarantine tables, new table versions, checkpoints)
write below the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage on a cluster. Only a local session (tests, a
laptop) gets a fresh folder of its own when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run
# time (runtime broadcast of small sides, skew-join splitting of hot keys,
# partition coalescing), and timestamps are read and written in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Stored payloads are whole files (megabytes per row): keep the rows per
    # Parquet read batch and per Arrow batch sent to the document decoders
    # small, so one batch of payloads stays far below executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # Streaming state (re-delivery keys, per-cell edit state) lives in RocksDB
    # on local disk with bounded memory instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "stokehold", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def bound_batches(spark: SparkSession) -> None:
    """Let no more rows reach a Python task at once than the recommended settings allow.

    Spark's own default is 10,000 rows. Of whole texts, that many fill both
    the executor's buffers and the Python worker's memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    most = int(RECOMMENDED_CONF[key])
    if not 0 < int(spark.conf.get(key)) <= most:
        spark.conf.set(key, str(most))


_LOCAL_ROOTS: dict[str, str] = {}


def resolve(spark: SparkSession, path: str) -> str:
    """A path as Spark reads it: one without a scheme belongs to the default file system.

    Paths on the local file system stay plain when that is the default, so
    that Python code in tasks can open them too; any other gets its full URI.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    full = hpath.getFileSystem(conf).makeQualified(hpath).toUri()
    default = jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).getScheme()
    if full.getScheme() != "file":
        return full.toString()
    return full.getPath() if default == "file" else f"file://{full.getPath()}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written state.

    Reads ``spark.checkpoint.dir`` from the session, else the folder set with
    ``setCheckpointDir``. A local session with neither gets a fresh folder
    once; a cluster session with neither is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir() or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOTS[sc.applicationId] = tempfile.mkdtemp(prefix="stokehold-")
    return resolve(spark, root).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one run's output."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


def read_table(spark: SparkSession, folder: str, name: str):
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by the Python workers of a local session.

    Cluster deployments ship the package with ``--py-files`` (or install
    it); a local session started from a script gets a zip of the package
    added once. Spark serves that file from this process to its workers.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    zip_path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="stokehold-py-")), "stokehold.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)

"""Session settings the operators rely on, and where jobs keep their outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall clock (run ids and dates are UTC), adaptive
# execution (runtime broadcast conversion, skew-join splitting, partition
# coalescing) and Arrow batches for the few Python steps.  What a Python step makes of a page
# is many times as large as the page, so its batches are small.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3000000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Create (or reuse) a session with the required settings; used by tools and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tidemark")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**REQUIRED_CONF, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return ready(spark)


def ready(spark: SparkSession) -> SparkSession:
    """Prepare a session once: required settings, a checkpoint folder and the package on Python workers.

    The checkpoint folder comes from ``spark.checkpoint.dir``.  Only when it is
    unset and the master is local (one machine, so a local folder is shared by
    every task) is a fresh folder created; on a cluster an unset folder is an
    error raised by the first job that needs it.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tidemark_ready", False):
        return spark
    configure(spark)
    if not (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()) and sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    if spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        ship_package(spark)
    sc._tidemark_ready = True
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables (feed partitions, state versions, archives) below it
    so that any executor, and a restarted job, can read them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return base.rstrip("/")


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one invocation of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make the package importable by Python workers that do not have it installed.

    The package is zipped once per application into the shared folder and added
    with ``addPyFile``.  On clusters where the shared folder is not a local or
    mounted path, install the package on the executors instead.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_tidemark_shipped", False):
        return
    base = shared_dir(spark)
    if "://" in base and not base.startswith("file:"):
        return
    folder = f"{base.removeprefix('file:')}/tidemark/pyfiles"
    os.makedirs(folder, exist_ok=True)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    path = f"{folder}/tidemark-{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.join("tidemark", os.path.relpath(full, package_dir)))
    sc.addPyFile(path)
    sc._tidemark_shipped = True

"""Session settings the jobs expect, and the shared folder for durable state."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are written against: UTC wall clock, adaptive execution
# (runtime broadcast of small sides, skewed-partition splitting, partition
# coalescing) and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", app_name: str = "stellate", **conf) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; extra ``conf`` wins."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime-settable options of :data:`RECOMMENDED_CONF` and make
    the package importable by the session's Python workers."""
    for k, v in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static options of an existing session stay as they are
            pass
    ship_package(spark)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application.

    Python functions that run in tasks (the pandas steps) are pickled by
    reference to their module, so executors must be able to import it.
    Where the package is installed on every node this is harmless.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="stellate-pkg-")
    archive = os.path.join(folder, "stellate.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def shared_state_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where durable job state goes.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh private folder, as in
    tests; a cluster session without it is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares")
    d = tempfile.mkdtemp(prefix="stellate-")
    spark.sparkContext.setCheckpointDir(d)
    return d

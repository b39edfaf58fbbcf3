"""Where jobs keep their warehouse, and the load they share."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stellate.plans.full_load import Feeds, full_warehouse_load
from stellate.plans.warehouse import Warehouse
from stellate.session import apply_recommended_conf, shared_state_dir

# The load clock of the packaged jobs: fixed, so their outputs repeat.
JOB_AS_OF = datetime(2026, 1, 5, 0, 0, 0)


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def job_root(spark: SparkSession, name: str, folder: str) -> str:
    """A folder for one job's tables in the shared state folder, per
    application and input folder."""
    app = spark.sparkContext.applicationId
    return f"{shared_state_dir(spark)}/stellate/{app}/{name}-{_tag(folder)}"


def fresh_warehouse(spark: SparkSession, name: str, folder: str) -> Warehouse:
    """An empty warehouse that no other run shares."""
    apply_recommended_conf(spark)
    return Warehouse(spark, f"{job_root(spark, name, folder)}/{uuid.uuid4().hex[:8]}")


def keep_rejected(spark: SparkSession, name: str, folder: str, rows: DataFrame, table: str = "quarantine") -> None:
    """Store the rows that a cleaning job turned away, replacing those of its last run."""
    Warehouse(spark, job_root(spark, name, folder)).overwrite(table, rows)


def full_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse of one full load of ``folder``'s feeds.

    Built on first use within an application and read by every report after
    that, as a warehouse is loaded once and queried many times.
    """
    apply_recommended_conf(spark)
    wh = Warehouse(spark, job_root(spark, "full", folder))
    if not wh.exists("load_audit") or wh.read("load_audit").isEmpty():
        full_warehouse_load(spark, Feeds.from_folder(spark, folder), wh, JOB_AS_OF)
    return wh

"""Erasing the personal data of customers, while their orders still count."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.functions import instant
from stellate.plans.warehouse import Warehouse

# What stands in place of each personal value; the country stays, for reports.
ERASED = {"customer_name": "erased", "email": "", "phone": "", "address": "", "city": "", "state": "", "postal_code": ""}


def inactive_customers(wh: Warehouse, since: datetime) -> DataFrame:
    """Ids of customers with no order dated ``since`` or later and no version
    that began then."""
    day = since.year * 10000 + since.month * 100 + since.day
    recent = wh.read("fact_order").where((F.col("date_month") >= day // 100) & (F.col("date_key") >= day))
    recent = recent.select("customer_key").distinct().withColumn("ordered", F.lit(True))
    versions = wh.read("dim_customer").select("customer_key", "customer_id", "effective_date")
    active = F.coalesce("ordered", F.col("effective_date") >= instant(since))
    seen = versions.join(recent, "customer_key", "left").groupBy("customer_id").agg(F.max(active).alias("active"))
    return seen.where(~F.col("active")).select("customer_id")


def _erased(rows: DataFrame, ids: DataFrame, as_of: datetime | None = None) -> DataFrame:
    marked = rows.join(ids.withColumn("_erase", F.lit(True)), "customer_id", "left")
    erase = F.col("_erase").isNotNull()
    new = {c: F.when(erase, F.lit(v)).otherwise(F.col(c)) for c, v in ERASED.items()}
    if as_of:
        done = F.struct(*ERASED).eqNullSafe(F.struct(*[F.lit(v).alias(c) for c, v in ERASED.items()]))
        new["updated_at"] = F.when(erase & ~done, instant(as_of)).otherwise(F.col("updated_at"))
    return marked.withColumns(new).drop("_erase")


def erase_customers(wh: Warehouse, customers: DataFrame, as_of: datetime) -> list[str]:
    """Erase the personal data of ``customers`` (``customer_id``) in every version,
    closed ones included, and in late records; their quarantined records go.

    Ids, countries, validity and keys stay, so every report over orders gives
    the same as before. Erasing again changes nothing. Older copies of the
    tables are deleted where ``wh`` wrote them. The folders of others are
    returned: they still hold the data, and whoever keeps them has to delete
    them. So do checkpoints of earlier loads, until Spark cleans them up.
    """
    ids = customers.select("customer_id").distinct().checkpoint()
    wh.overwrite("dim_customer", _erased(wh.read("dim_customer"), ids, as_of))
    wh.overwrite("late_customers", _erased(wh.read("late_customers"), ids))
    theirs = (F.col("entity") == "dim_customer") & (F.col("business_key") == F.col("customer_id"))
    wh.overwrite("quarantine", wh.read("quarantine").join(ids, theirs, "left_anti"))
    return [f for t in ("dim_customer", "late_customers", "quarantine") for f in wh.drop_old_versions(t)]
